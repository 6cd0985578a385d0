"""Dataset definitions for keyed tables, and the four listed-company presets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import TypeVar

from windrow.functions.windows import GRAINS, DateRange

# The API truncates responses at ROW_CAP rows. A response that reaches SPLIT_THRESHOLD rows is
# treated as possibly truncated.
ROW_CAP = 6000
SPLIT_THRESHOLD = 5500

# Metadata columns that loads add to stored rows.
RESERVED_COLUMNS = {
    "run_seq",
    "run_date",
    "shard_no",
    "load_window",
    "window_start",
    "window_end",
}

_SomeDataset = TypeVar("_SomeDataset", bound="Dataset")


@dataclass(frozen=True, kw_only=True)
class Dataset:
    """A table with a business key.

    Attributes:
        name: The name of the source table or client method, and of the directories in a store.
        columns: The Spark SQL type of each known source column.
        key: The business key. Keys are compared with exact, null-safe equality.
        fields: The columns to load. Defaults to all ``columns`` except the ``order`` columns.
        order: The ordering columns for deduplication. The row that sorts last is kept per key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    fields: tuple[str, ...] = ()
    order: tuple[str, ...] = ("row_seq",)

    def __post_init__(self) -> None:
        if not self.order:
            raise ValueError(f"{self.name}: keeping the last row needs an order column")
        if not self.fields:
            default_fields = tuple(
                name for name in self.columns if name not in self.order
            )
            object.__setattr__(self, "fields", default_fields)
        if conflicts := RESERVED_COLUMNS.intersection(self.stored_columns):
            raise ValueError(
                f"{self.name}: rename {sorted(conflicts)}, which loads add themselves"
            )

    def with_fields(self: _SomeDataset, fields: Iterable[str] | None) -> _SomeDataset:
        """Return a copy with the given fields, or with the current fields if none are given."""
        return replace(self, fields=tuple(dict.fromkeys(fields or ())) or self.fields)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """The order columns and the fields."""
        return tuple(dict.fromkeys((*self.order, *self.fields)))

    def fields_among(self, columns: Iterable[str]) -> list[str]:
        """Filter stored column names to the source fields, regardless of which run loaded them."""
        metadata_columns = RESERVED_COLUMNS.union(self.order).difference(self.fields)
        return [name for name in columns if name not in metadata_columns]

    def type_of(self, column: str) -> str:
        """Return a column's declared type, defaulting to string to avoid lossy casts."""
        return self.columns.get(column, "string")

    def schema(self, columns: Iterable[str] | None = None) -> str:
        """Return the DDL schema of the given columns, or of all declared columns by default."""
        return ", ".join(
            f"`{name}` {self.type_of(name)}" for name in columns or self.columns
        )


@dataclass(frozen=True, kw_only=True)
class SnapshotDataset(Dataset):
    """A dimension table that is loaded as a full snapshot on every run.

    Attributes:
        shard_column: The column used to split source requests into shards.
        shards: The shard values to request. Later shards take precedence on duplicate keys.
            If empty, all rows are requested.
        pull_column: The source table column holding the UTC timestamp of each row's pull.
    """

    shard_column: str
    shards: tuple[str, ...] = ()
    pull_column: str = "pulled_at"


@dataclass(frozen=True, kw_only=True)
class EventDataset(Dataset):
    """A fact table that is loaded incrementally by date window.

    Attributes:
        date_column: Assigns each row to a window. A ``YYYYMMDD`` string, date or timestamp.
        grain: The window size: ``day``, ``week`` or ``month``.
        split_threshold: The source row count at which a multi-day window is split into daily
            windows. ``None`` disables splitting.
    """

    date_column: str
    grain: str = "month"
    split_threshold: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.grain not in GRAINS:
            raise ValueError(
                f"{self.name}: grain {self.grain!r} is not one of {GRAINS}"
            )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Presets: the API's table and column names, with their business keys and default fields.

SECURITIES = SnapshotDataset(
    name="stock_basic",
    columns={
        "row_seq": "bigint",
        **_string_columns(
            "ts_code", "symbol", "name", "area", "industry", "market", "exchange"
        ),
        **_string_columns("list_status", "list_date", "is_hs"),
    },
    key=("ts_code",),
    shard_column="list_status",
)

COMPANIES = SnapshotDataset(
    name="stock_company",
    columns={
        "row_seq": "bigint",
        **_string_columns("ts_code", "exchange", "chairman", "manager", "secretary"),
        "reg_capital": "double",
        **_string_columns("setup_date", "province", "city", "website"),
        "employees": "bigint",
        **_string_columns("introduction", "main_business", "business_scope"),
    },
    key=("ts_code",),
    shard_column="exchange",
    shards=("SSE", "SZSE", "BSE"),
)

OFFICERS = EventDataset(
    name="stk_managers",
    columns={
        "row_seq": "bigint",
        **_string_columns(
            "ts_code", "ann_date", "name", "title", "begin_date", "end_date"
        ),
        **_string_columns("gender", "resume"),
    },
    key=("ts_code", "ann_date", "name", "title", "begin_date", "end_date"),
    fields=("ts_code", "ann_date", "name", "title", "begin_date", "end_date"),
    date_column="ann_date",
    grain="month",
)

UNLOCKS = EventDataset(
    name="share_float",
    columns={
        "row_seq": "bigint",
        **_string_columns(
            "ts_code", "ann_date", "float_date", "holder_name", "share_type"
        ),
        "float_share": "double",
        "float_ratio": "double",
    },
    key=("ts_code", "float_date", "holder_name", "share_type", "ann_date"),
    date_column="float_date",
    grain="week",
    split_threshold=SPLIT_THRESHOLD,
)

EVENT_PRESETS = (OFFICERS, UNLOCKS)
PRESETS: dict[str, Dataset] = {
    dataset.name: dataset for dataset in (SECURITIES, COMPANIES, OFFICERS, UNLOCKS)
}

# Default date range for the built-in load and planning jobs: six full years.
HISTORY_RANGE = DateRange(date(2019, 1, 1), date(2024, 12, 31))
