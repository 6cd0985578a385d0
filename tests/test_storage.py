"""Tests for file I/O, tables and upserts."""

from __future__ import annotations

import csv
import os
import random
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when, xxhash64

from tests.helpers import make_df, collect_tuples
from windrow import UNLOCKS
from windrow.curation.ordering import read_with_positions, write_sorted
from windrow.functions.values import value_counts
from windrow.session import new_scratch_path, temporary_conf
from windrow.storage import files, history
from windrow.storage.files import FORMATS, create_text
from windrow.storage.table import Table, replace_tables


def test_csv_round_trips_arbitrary_text_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "001",
        "股",
        "𠀀",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000)]
    texts.append("长" * 200_000)
    rows = sorted((text, str(n), text) for n, text in enumerate(texts))
    table = Table(spark, str(tmp_path), "csv").write(
        make_df(spark, "a string, n string, b string", rows)
    )
    assert collect_tuples(table.read()) == rows

    csv.field_size_limit(1_000_000)
    parsed_rows = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_rows += [
                (row["a"], row["n"], row["b"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(parsed_rows) == rows


def test_csv_preserves_microseconds(spark, tmp_path):
    rows = [(1, datetime(2023, 3, 12, 2, 30, 0, 123456))]
    table = Table(spark, str(tmp_path), "csv").write(
        make_df(spark, "n int, at timestamp_ntz", rows)
    )
    assert collect_tuples(table.read()) == rows


@pytest.mark.parametrize("file_format", FORMATS)
def test_replace_partitions_overwrites_staged_and_drops_emptied_partitions(
    spark, tmp_path, file_format
):
    table = Table(spark, str(tmp_path), file_format, ["p"])
    table.write(make_df(spark, "v string, p int", [("old", 1), ("old", 2), ("old", 3)]))
    staged = table.stage(make_df(spark, "v string, p int", [("new", 2)]))
    assert table.read().count() == 3

    table.publish(staged, "replace_partitions", emptied=[3])
    assert collect_tuples(table.read()) == [("new", 2), ("old", 1)]
    assert collect_tuples(table.read([1, 9])) == [("old", 1)]
    direct_read_df = spark.read.format(file_format).load(str(tmp_path), header=True)
    assert collect_tuples(direct_read_df) == collect_tuples(table.read())
    (retired_dir,) = history.list_retired_folders(table)
    assert sorted(os.listdir(retired_dir)) == ["p=2", "p=3"]
    assert collect_tuples(history.read_as_of(table, 1)) == [
        ("old", 1),
        ("old", 2),
        ("old", 3),
    ]


_MOVES_PER_OPERATION = {"replace": 3, "replace_partitions": 3, "append": 2}


@pytest.mark.parametrize(
    ("mode", "moves_made"),
    [(m, n) for m in _MOVES_PER_OPERATION for n in range(_MOVES_PER_OPERATION[m])],
)
def test_interrupted_publish_blocks_reads_until_recovered(
    spark, tmp_path, monkeypatch, mode, moves_made
):
    original_move, completed_moves = files.move, []

    def move_or_fail(*args):
        if len(completed_moves) == moves_made:
            raise InterruptedError
        completed_moves.append(args)
        original_move(*args)

    old_rows = [("a", 1), ("a", 2)]
    new_rows = [("b", 2), ("b", 3)]
    table = Table(spark, str(tmp_path), partition_by=["p"])
    table.write(make_df(spark, "v string, p int", old_rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        table.write(make_df(spark, "v string, p int", new_rows), mode, {"note": 2})
    with pytest.raises(RuntimeError, match="half published"):
        table.read()
    retained_rows = {
        "replace": [],
        "replace_partitions": old_rows[:1],
        "append": old_rows,
    }[mode]
    assert (collect_tuples(table.recover().read()), table.version().notes) == (
        retained_rows + new_rows,
        {"note": 2},
    )


def test_write_rejects_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="weren't published"):
        Table(spark, str(tmp_path)).write(spark.range(1))
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_opening_table_without_partition_spec_preserves_partitioning(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["p"])
    table_without_spec = Table(spark, str(tmp_path))
    df = make_df(spark, "v string, p int", [("a", 1), ("b", 2)])
    table.write(df, "append")
    assert history.list_retired_folders(table_without_spec) == []
    with pytest.raises(ValueError, match="partitioned by"):
        table_without_spec.write(df, "append")
    table_without_spec.compact()
    assert collect_tuples(table.read([2])) == [("b", 2)]
    assert len(history.list_retired_folders(table_without_spec)) == 1


def test_append_supports_mixed_formats_and_schema_evolution(spark, tmp_path):
    Table(spark, str(tmp_path), "csv").write(
        make_df(spark, "k string, v string", [("001", "a")])
    )
    Table(spark, str(tmp_path), "csv").write(
        make_df(spark, "v string, k string", [("b", "2")]), "append"
    )
    table = Table(spark, str(tmp_path)).write(
        make_df(spark, "k string, x int", [("3", 7)]), "append"
    )
    assert collect_tuples(table.read()) == [
        ("001", "a", None),
        ("2", "b", None),
        ("3", None, 7),
    ]


@pytest.mark.parametrize("name", ["two words", "股票", "a=b", "100%", "x[1]"])
def test_table_can_be_overwritten_from_itself_with_special_characters_in_path(
    spark, tmp_path, name
):
    table = Table(spark, str(tmp_path / name)).write(spark.range(3))
    table.write(table.read().filter("id > 0"))
    (retired_dir,) = history.list_retired_folders(table)
    assert (
        files.read_files(spark, retired_dir, "id long").count(),
        table.read().count(),
    ) == (3, 2)


def test_compaction_preserves_rows_and_notes_after_multiple_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in range(1, 6):
        table.write(
            spark.range(version, version + 1, numPartitions=1), "append", {"n": version}
        )
        assert table.version().number == version
        assert (len(table.version().added), table.version().layouts[0].entries) == (
            1,
            [],
        )
    table.compact()
    assert collect_tuples(table.read()) == [(version,) for version in range(1, 6)]
    assert (len(list(tmp_path.glob("*.parquet"))), table.version().notes) == (
        1,
        {"n": 5},
    )


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    create_text(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        create_text(spark, str(tmp_path / "1.json"), "second")
    assert (tmp_path / "1.json").read_text() == "first"


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    partition_col = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100).alias("p")
    df = spark.range(100_000, numPartitions=8).select(
        xxhash64("id").alias("v"), partition_col
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"
    ):
        Table(spark, str(tmp_path), partition_by=["p"]).write(df)
    assert len(list(tmp_path.glob("p=0/*.parquet"))) > 2


def test_replace_partitions_returns_exact_row_counts_under_skew(spark, tmp_path):
    partition_col = when(col("id") % 2 == 0, 0).otherwise(col("id") % 10).alias("p")
    df = spark.range(100_000, numPartitions=8).select(
        xxhash64("id").alias("v"), partition_col
    )
    table = Table(spark, str(tmp_path), partition_by=["p"])
    with temporary_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"
    ):
        row_counts = table.replace_partitions(df, range(10))
    assert len(list(tmp_path.glob("p=0/*.parquet"))) > 2
    assert row_counts == {str(p): 10_000 * (p % 2) if p else 50_000 for p in range(10)}
    assert table.read().count() == 100_000
    with pytest.raises(ValueError, match="not named"):
        table.replace_partitions(df, [0, 1])
    assert table.version().number == 1


@pytest.mark.parametrize("values", [1, 6, 3072, 20_000])
def test_value_counts_are_exact_up_to_cardinality_limit(spark, values):
    value_col = (col("id") % values).cast("string")
    (counts,) = (
        spark.range(values * 3, numPartitions=8)
        .agg(value_counts(value_col, values))
        .first()
    )
    assert dict(counts) == {str(n): 3 for n in range(values)}


def test_write_sorted_orders_rows_across_files_by_file_name(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    values = random.Random(4).sample(range(5000), 500)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_sorted(table, make_df(spark, "v int", [(v,) for v in values]), ["v"])
    paths = sorted(tmp_path.glob("*.parquet"))
    assert len(paths) > 1
    assert [
        v for file in paths for v in pq.read_table(file)["v"].to_pylist()
    ] == sorted(values)
    assert collect_tuples(read_with_positions(table)) == list(
        enumerate(sorted(values), start=1)
    )


def _make_unlocks_df(spark, *rows):
    columns = ("row_seq", "ts_code", "float_date", "float_share")
    return make_df(spark, UNLOCKS.schema(), [dict(zip(columns, row)) for row in rows])


def test_replace_tables_leaves_all_tables_unchanged_if_one_write_fails(spark, tmp_path):
    first_table, second_table = (
        Table(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    replace_tables((first_table, spark.range(1)), (second_table, spark.range(2)))
    failing_df = spark.range(1).select(raise_error("lost").cast("bigint").alias("id"))
    with pytest.raises(SparkRuntimeException):
        replace_tables((first_table, spark.range(9)), (second_table, failing_df))
    assert (first_table.read().count(), second_table.read().count()) == (1, 2)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
