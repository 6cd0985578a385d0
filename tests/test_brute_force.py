"""Tests for jobs with no SQL equivalent, checked against plain Python or their error bounds."""

from __future__ import annotations

import collections
import re
import unicodedata

from tests.helpers import read_table_as_dicts, run_sql, sort_rows, collect_tuples
from windrow.marts.jobs import interlock_groups
from windrow.quality.jobs import (
    estimate_distinct_keys,
    find_holder_name_variants,
    validate_unlocks,
)
from windrow.quality.sql import EXACT_DISTINCT_KEYS_SQL
from windrow.sources.tables import read_table
from windrow.storage.table import Table


def test_holder_name_variants(spark, data_dir):
    counts = collections.Counter(
        row["holder_name"] for row in read_table_as_dicts(data_dir, "share_float")
    )
    variants = collections.defaultdict(list)
    for name in counts.keys() - {None}:
        normalized = unicodedata.normalize("NFKC", name).replace(" ", "")
        variants[re.sub("[A-Z]", lambda match: match[0].lower(), normalized)].append(
            name
        )
    expected = [
        (
            name,
            normalized,
            counts[name],
            min(names, key=lambda variant: (-counts[variant], variant)),
        )
        for normalized, names in variants.items()
        for name in names
        if normalized and len(names) > 1
    ]
    assert collect_tuples(find_holder_name_variants(spark, data_dir)) == sort_rows(
        expected
    )


def test_interlock_groups(spark, data_dir):
    group_by_code, first_code_by_manager = {}, {}
    for row in read_table_as_dicts(data_dir, "stk_managers"):
        if row["ts_code"] is None:
            continue
        current_group = group_by_code.setdefault(row["ts_code"], {row["ts_code"]})
        if row["name"]:
            linked_group = group_by_code[
                first_code_by_manager.setdefault(row["name"], row["ts_code"])
            ]
            if linked_group is not current_group:
                linked_group |= current_group
                group_by_code.update(dict.fromkeys(current_group, linked_group))
    expected = [(code, min(group), len(group)) for code, group in group_by_code.items()]
    assert collect_tuples(interlock_groups(spark, data_dir)) == sort_rows(expected)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_by_period = {
        row["period"]: row
        for row in run_sql(data_dir, EXACT_DISTINCT_KEYS_SQL).to_pylist()
    }
    estimates = estimate_distinct_keys(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact_by_period)
    for row in estimates:
        exact = exact_by_period[row.period]
        assert row.row_count == exact["row_count"]
        for metric in ("keys", "holders"):
            assert abs(row[f"approx_{metric}"] - exact[metric]) <= max(
                0.05 * exact[metric], 2
            )


def test_every_unlock_is_written_unchanged_to_either_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    validate_unlocks(spark, awkward_dir, str(tmp_path))
    clean_df, quarantine_df = (
        Table(spark, str(tmp_path / name)).read() for name in ("clean", "quarantine")
    )
    written_df = clean_df.unionByName(quarantine_df.drop("faults"))
    source_df = read_table(spark, awkward_dir, "share_float")
    assert not clean_df.isEmpty()
    assert written_df.count() == source_df.count()
    assert written_df.exceptAll(source_df).isEmpty()
