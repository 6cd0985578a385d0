"""Current records, change detection and SCD2 history from snapshots of the two dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from windrow.datasets import (
    COMPANIES,
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    Dataset,
    SnapshotDataset,
)
from windrow.functions.dates import parse_yyyymmdd
from windrow.functions.values import empty_as_null, concat_matching_labels
from windrow.operators.dedup import keep_last
from windrow.operators.union import SHARD_NO, select_shards
from windrow.session import materialize


def get_latest_per_code(pulls_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each code's last row in the latest pull that contains the code."""
    non_null_df = pulls_df.filter(isnotnull("ts_code"))
    return keep_last(non_null_df, ["ts_code"], ["pulled_at", "row_seq"]).select(
        "ts_code", *columns
    )


def get_latest_industries(securities_df: DataFrame) -> DataFrame:
    """Return each code's latest ``industry``, with empty strings converted to null."""
    return get_latest_per_code(securities_df, "industry").withColumn(
        "industry", empty_as_null("industry")
    )


def snapshots(pulls_df: DataFrame, dataset: SnapshotDataset) -> DataFrame:
    """Deduplicate to one row per pull and non-null code, using the same rules as a snapshot load."""
    shards_df = select_shards(
        pulls_df.filter(isnotnull("ts_code")), dataset.shard_column, dataset.shards
    )
    return keep_last(
        shards_df, ["ts_code", "pulled_at"], [SHARD_NO, *dataset.order]
    ).drop(SHARD_NO)


def diff_snapshots(pulls_df: DataFrame, dataset: SnapshotDataset) -> DataFrame:
    """Return the codes ``added``, ``removed`` or ``changed`` in each pull, with the changed fields."""
    compare_cols = [name for name in dataset.fields if name != "ts_code"]
    df = _with_adjacent_pulls(pulls_df, dataset).withColumns(
        {
            "before": lag(struct(*compare_cols)).over(_code_window_spec()),
            "seen_next": lead("pulled_at").over(_code_window_spec()),
        }
    )
    changed_fields = concat_matching_labels(
        {n: ~col(n).eqNullSafe(col("before")[n]) for n in compare_cols}
    )
    df = df.withColumn("changed_fields", when(col("continues"), changed_fields))

    def build_change_record(
        timestamp_col: str, change_type: str, fields: Column
    ) -> Column:
        return struct(
            col(timestamp_col).alias("pulled_at"),
            "ts_code",
            lit(change_type).alias("change_type"),
            fields.cast("string").alias("changed_fields"),
        )

    is_added = ~col("continues") & isnotnull("previous_pull")
    is_removed = ~col("next_pull").eqNullSafe(col("seen_next"))
    changes = array(
        when(is_added, build_change_record("pulled_at", "added", lit(None))),
        when(
            isnotnull("changed_fields"),
            build_change_record("pulled_at", "changed", col("changed_fields")),
        ),
        when(is_removed, build_change_record("next_pull", "removed", lit(None))),
    )
    return df.select(inline(array_compact(changes)))


def build_scd2_history(
    pulls_df: DataFrame, dataset: SnapshotDataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD2 history: one version per code and run of consecutive pulls with equal ``tracked_cols``.

    ``valid_to`` is the first pull after the version ends, or null if it is current in the latest pull.
    """
    tracked_values = struct(*tracked_cols)
    is_unchanged = col("continues") & tracked_values.eqNullSafe(
        lag(tracked_values).over(_code_window_spec())
    )
    return (
        _with_adjacent_pulls(pulls_df, dataset)
        .withColumn("valid_from", when(~is_unchanged, col("pulled_at")))
        .withColumn("valid_from", F.max("valid_from").over(_code_window_spec()))
        .groupBy("ts_code", "valid_from", *tracked_cols)
        .agg(max_by("next_pull", "pulled_at").alias("valid_to"))
        .select("ts_code", "valid_from", "valid_to", *tracked_cols)
    )


def build_master_records(
    securities_df: DataFrame,
    companies_df: DataFrame,
    announcements_df: DataFrame,
    unlocks_df: DataFrame,
) -> DataFrame:
    """Build one record per code in either dimension's latest pull, with distinct event counts."""
    basic_df = snapshots(_filter_latest_pull(securities_df), SECURITIES).select(
        "ts_code",
        "name",
        "industry",
        "list_status",
        parse_yyyymmdd("list_date").alias("list_date"),
    )
    company_df = snapshots(_filter_latest_pull(companies_df), COMPANIES).select(
        "ts_code", "chairman", "province", "reg_capital", "employees"
    )
    presence = (
        when(isnull("in_company"), "basic_only")
        .when(isnull("in_basic"), "company_only")
        .otherwise("both")
    )
    return (
        basic_df.withColumn("in_basic", lit(True))
        .join(company_df.withColumn("in_company", lit(True)), "ts_code", "full")
        .join(
            _count_distinct_events(announcements_df, OFFICERS, "officer_events"),
            "ts_code",
            "left",
        )
        .join(
            _count_distinct_events(unlocks_df, UNLOCKS, "unlock_events"),
            "ts_code",
            "left",
        )
        .select(
            "ts_code",
            presence.alias("presence"),
            *basic_df.columns[1:],
            *company_df.columns[1:],
            *[
                zeroifnull(name).alias(name)
                for name in ("officer_events", "unlock_events")
            ],
        )
    )


def _filter_latest_pull(pulls_df: DataFrame) -> DataFrame:
    return pulls_df.filter(
        col("pulled_at") == pulls_df.agg(F.max("pulled_at")).scalar()
    )


def _count_distinct_events(
    df: DataFrame, dataset: Dataset, output_col: str
) -> DataFrame:
    return (
        df.select(*dataset.key)
        .distinct()
        .groupBy("ts_code")
        .agg(count("*").alias(output_col))
    )


def _code_window_spec() -> WindowSpec:
    """Return a window over each code's snapshots: at most one row per pull, despite source duplicates."""
    return Window.partitionBy("ts_code").orderBy("pulled_at")


def _with_adjacent_pulls(pulls_df: DataFrame, dataset: SnapshotDataset) -> DataFrame:
    """Return snapshot rows with adjacent pull times; ``continues`` flags codes in the previous pull."""
    pull_window = Window.orderBy("pulled_at")
    pull_times_df = pulls_df.select("pulled_at").distinct()
    adjacent_pulls_df = pull_times_df.withColumns(
        {
            "previous_pull": lag("pulled_at").over(pull_window),
            "next_pull": lead("pulled_at").over(pull_window),
        }
    )
    snapshots_df = snapshots(pulls_df, dataset).join(
        materialize(adjacent_pulls_df, "pulls"), "pulled_at"
    )
    in_previous_pull = (
        lag("next_pull").over(_code_window_spec()).eqNullSafe(col("pulled_at"))
    )
    return snapshots_df.withColumn("continues", in_previous_pull)
