"""Run audits against a store's own manifest and call log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.audits.calls import audit_rate_limit, audit_retries
from windrow.audits.coverage import find_failure_backlog, find_gaps, find_overlaps
from windrow.audits.repairs import plan_repairs
from windrow.audits.thin_windows import find_low_volume_windows
from windrow.datasets import EVENT_PRESETS
from windrow.operators.union import union_by_name
from windrow.plans.manifest import compute_high_water_marks, summarize_runs
from windrow.sources.calls import CallPolicy
from windrow.storage.store import Store

_MANIFEST_REPORTS = {
    "marks": compute_high_water_marks,
    "runs": summarize_runs,
    "gaps": find_gaps,
    "overlaps": find_overlaps,
    "failures": find_failure_backlog,
    "thin_windows": find_low_volume_windows,
    "repairs": plan_repairs,
}
REPORTS = (*_MANIFEST_REPORTS, "retries", "pacing")


def audit_store(
    store: Store, report: str, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Run one of ``REPORTS`` on the store's event presets, checking calls against ``policy``."""
    if report not in REPORTS:
        raise ValueError(f"report {report!r} is not one of {REPORTS}")
    manifest = union_by_name(map(store.entries, EVENT_PRESETS))
    if report in _MANIFEST_REPORTS:
        return _MANIFEST_REPORTS[report](manifest)
    call_log = union_by_name(map(store.calls, EVENT_PRESETS))
    if report == "retries":
        return audit_retries(call_log, manifest, policy)
    return audit_rate_limit(call_log, policy)
