"""Change data feed for a consolidated dataset, for consumers that maintain a downstream copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when

from windrow.datasets import EventDataset
from windrow.functions.dates import parse_yyyymmdd
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.loads.commit import is_key_partitioned_by_day
from windrow.operators.dedup import get_available_key, last_values
from windrow.operators.union import union_by_name
from windrow.plans.volumes import event_date_string
from windrow.storage.history import get_partitions_as_of, get_changed_partitions
from windrow.storage.store import Store


def changes_since(
    store: Store, dataset: EventDataset, since: int, until: int | None = None
) -> DataFrame:
    """Return keys whose consolidated row was ``added``, ``removed`` or ``changed`` since a bookmark.

    Each non-key field is returned as ``old_FIELD`` and ``new_FIELD``. Rows reloaded with identical
    values are not reported. A single aggregation consolidates and compares both versions. If the
    key includes the event date, only the days written between the bookmarks are shuffled.

    Args:
        since: The starting :meth:`Store.bookmark`. Directories replaced since then must not have
            expired.
        until: The ending bookmark. Defaults to the latest.
    """
    latest = store.bookmark(dataset)
    until = latest if until is None else until
    if not 0 <= since <= until <= latest:
        raise ValueError(
            f"{dataset.name}: bookmarks {since} to {until} aren't in 0 to {latest}"
        )
    rows = _read_change_candidates(store, dataset, since, until)
    key = get_available_key(dataset.key, rows.columns)
    if not key:
        raise ValueError(f"{dataset.name}: rows without a key column can't be matched")

    value_cols = [
        name
        for name in dataset.fields_among(rows.drop("_side").columns)
        if name not in key
    ]
    order_cols = [*WINDOW_BOUNDS, *dataset.order]
    latest_per_key = rows.groupBy(*key).agg(
        last_values(rows, value_cols, order_cols, among=col("_side") != "new").alias(
            "_old"
        ),
        last_values(rows, value_cols, order_cols, among=col("_side") != "old").alias(
            "_new"
        ),
    )
    old, new = col("_old"), col("_new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return latest_per_key.filter(~old.eqNullSafe(new)).select(
        change_type.alias("change_type"),
        *key,
        *[old[name].alias(f"old_{name}") for name in value_cols],
        *[new[name].alias(f"new_{name}") for name in value_cols],
    )


def _read_change_candidates(
    store: Store, dataset: EventDataset, since: int, until: int
) -> DataFrame:
    """Read rows replaced or written between the bookmarks, plus rows that may share their keys.

    The ``_side`` column tags each row as ``old``, ``new`` or ``both``.
    """

    def read_side(windows: set[str], bookmark: int, side: str) -> DataFrame:
        return store.raw_windows(dataset, windows, bookmark).withColumn(
            "_side", lit(side)
        )

    raw = store.raw(dataset)
    changed = get_changed_partitions(raw, since, until)
    unchanged = get_partitions_as_of(raw, until) - changed
    changed_df = union_by_name(
        [read_side(changed, since, "old"), read_side(changed, until, "new")]
    )
    if not changed or is_key_partitioned_by_day(raw.version(until), dataset):
        return union_by_name(
            [
                changed_df,
                read_side(_find_overlapping_windows(unchanged, changed), until, "both"),
            ]
        )

    # Partition pruning by window label is unsafe here, so filter on each row's event date instead.
    rows = union_by_name([changed_df, read_side(unchanged, until, "both")])
    if dataset.date_column not in set(dataset.key).intersection(rows.columns):
        return rows
    # Wrap the date in a struct for a null-safe join, so that invalid dates match each other.
    day = struct(parse_yyyymmdd(event_date_string(dataset)).alias("day")).alias("_day")
    changed_days = broadcast(changed_df.select(day).distinct())
    return rows.select("*", day).join(changed_days, "_day", "left_semi").drop("_day")


def _find_overlapping_windows(windows: set[str], other_windows: set[str]) -> set[str]:
    days = {day for label in other_windows for day in _day_ordinals(label)}
    return {label for label in windows if not days.isdisjoint(_day_ordinals(label))}


def _day_ordinals(label: str) -> range:
    window = DateRange.from_label(label)
    return range(window.start.toordinal(), window.end.toordinal() + 1)
