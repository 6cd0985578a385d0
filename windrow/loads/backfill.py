"""Entry point for backfilling multiple datasets over a date range."""

from __future__ import annotations

import collections
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from windrow.datasets import (
    COMPANIES,
    EVENT_PRESETS,
    PRESETS,
    SECURITIES,
    SPLIT_THRESHOLD,
    UNLOCKS,
    Dataset,
    EventDataset,
)
from windrow.functions.windows import DateRange
from windrow.loads.consolidate import consolidate
from windrow.loads.events import WINDOWS_PER_COMMIT, load_events
from windrow.loads.snapshots import load_snapshot
from windrow.loads.summary import RunSummary
from windrow.plans.ranges import resolve_range
from windrow.session import run_concurrently
from windrow.sources.base import Source
from windrow.storage.store import Store


@dataclass(frozen=True)
class BackfillOptions:
    """Backfill configuration. The file format is configured on the :class:`Store`.

    Attributes:
        datasets: Preset names; empty means all four.
        start_date, end_date, years: The event date range, as ``YYYYMMDD`` strings and a lookback.
        today: The default end date; defaults to the current market date.
        grains: ``day``, ``week`` or ``month`` per event dataset.
        split_threshold: Row count at which a share-unlock window is split into daily windows.
        fields: The fields to load per dataset; an empty list means the default fields.
        list_status: The listing status of the securities to load; empty means all.
        exchanges: The exchanges to load company profiles from; later ones take precedence.
        resume, force, windows_per_commit: See :func:`load_events`.
        consolidate: Whether to rebuild the curated event tables after loading.
    """

    datasets: Sequence[str] = ()
    start_date: str | None = None
    end_date: str | None = None
    years: int | None = None
    today: date | None = None
    grains: Mapping[str, str] = field(default_factory=dict)
    split_threshold: int | None = SPLIT_THRESHOLD
    fields: Mapping[str, Sequence[str]] = field(default_factory=dict)
    list_status: str = ""
    exchanges: Sequence[str] = COMPANIES.shards
    resume: bool = False
    force: bool = False
    consolidate: bool = False
    windows_per_commit: int = WINDOWS_PER_COMMIT

    def chosen_datasets(self) -> list[Dataset]:
        """Return the selected presets with these options applied, dimension tables first."""
        _validate_dataset_names([*self.datasets, *self.fields], PRESETS)
        _validate_dataset_names(
            self.grains, [dataset.name for dataset in EVENT_PRESETS]
        )
        overrides: dict[str, dict] = {name: {} for name in PRESETS}
        overrides[SECURITIES.name]["shards"] = (
            (self.list_status,) if self.list_status else ()
        )
        overrides[COMPANIES.name]["shards"] = tuple(self.exchanges) or COMPANIES.shards
        overrides[UNLOCKS.name]["split_threshold"] = self.split_threshold
        for name, grain in self.grains.items():
            overrides[name]["grain"] = grain
        return [
            replace(preset, **overrides[name]).with_fields(self.fields.get(name))
            for name, preset in PRESETS.items()
            if name in (self.datasets or PRESETS)
        ]


def backfill(
    store: Store,
    sources: Source | Mapping[str, Source],
    options: BackfillOptions = BackfillOptions(),
) -> list[RunSummary]:
    """Load the selected datasets from a shared or per-dataset source and return a summary of each.

    Unknown datasets or grains, invalid dates and reversed ranges raise ``ValueError`` before
    anything is written. Datasets that share a source load sequentially, since they share its rate
    limit. Different sources load concurrently, which keeps the cluster busy while one of the loads
    is planning or committing.
    """
    datasets = options.chosen_datasets()
    if not isinstance(sources, Mapping):
        sources = dict.fromkeys(PRESETS, sources)
    _validate_dataset_names([dataset.name for dataset in datasets], sources)
    range_args = (options.start_date, options.end_date, options.years, options.today)
    has_events = any(isinstance(dataset, EventDataset) for dataset in datasets)
    date_range = resolve_range(store.spark, *range_args) if has_events else None

    datasets_by_source = collections.defaultdict(list)
    for dataset in datasets:
        datasets_by_source[id(sources[dataset.name])].append(dataset)

    def load_sequentially(source_datasets: list[Dataset]) -> list[RunSummary]:
        return [
            _load(store, sources[d.name], d, date_range, options)
            for d in source_datasets
        ]

    runs = run_concurrently(store.spark, load_sequentially, datasets_by_source.values())
    summaries = {summary.dataset: summary for run in runs for summary in run}
    return [summaries[dataset.name] for dataset in datasets]


def _load(
    store: Store,
    source: Source,
    dataset: Dataset,
    date_range: DateRange | None,
    options: BackfillOptions,
) -> RunSummary:
    if not isinstance(dataset, EventDataset):
        return load_snapshot(store, source, dataset)
    load_kwargs = {
        name: getattr(options, name)
        for name in ("resume", "force", "windows_per_commit")
    }
    summary = load_events(store, source, dataset, date_range, **load_kwargs)
    if options.consolidate:
        summary = replace(summary, curated_rows=consolidate(store, dataset))
    return summary


def _validate_dataset_names(names: Iterable[str], valid_names: Iterable[str]) -> None:
    unknown = sorted(set(names).difference(valid_names))
    if unknown:
        raise ValueError(
            f"unknown datasets {unknown}; expected some of {sorted(valid_names)}"
        )
