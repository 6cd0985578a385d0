"""Windowed backfills, consolidation and audits of keyed, dated tables on Apache Spark."""

from windrow.curation.publish import publish_current
from windrow.datasets import (
    COMPANIES,
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    EventDataset,
    SnapshotDataset,
)
from windrow.functions.windows import DateRange
from windrow.loads.backfill import BackfillOptions, backfill
from windrow.loads.changes import changes_since
from windrow.loads.consolidate import consolidate
from windrow.loads.events import load_events, reload_windows
from windrow.loads.export import export_curated
from windrow.loads.refresh import refresh
from windrow.loads.snapshots import load_snapshot
from windrow.loads.summary import RunSummary
from windrow.session import get_session, local_session
from windrow.sources.base import SourceError
from windrow.sources.calls import CallPolicy
from windrow.sources.client_source import ClientSource
from windrow.sources.table_source import TableSource
from windrow.storage.store import Store

__all__ = [
    "COMPANIES",
    "OFFICERS",
    "SECURITIES",
    "UNLOCKS",
    "BackfillOptions",
    "CallPolicy",
    "ClientSource",
    "DateRange",
    "EventDataset",
    "RunSummary",
    "SnapshotDataset",
    "SourceError",
    "Store",
    "TableSource",
    "backfill",
    "changes_since",
    "consolidate",
    "export_curated",
    "get_session",
    "load_events",
    "load_snapshot",
    "local_session",
    "publish_current",
    "refresh",
    "reload_windows",
]
