"""Tests for reading, converting and adopting the output folders of single-machine loaders.

All files here, including the corrupt ones, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, length, transform

from tests.helpers import make_df, jan, jan_range, sort_rows, collect_tuples
from windrow import (
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    Store,
    TableSource,
    consolidate,
    load_events,
)
from windrow.folders.adoption import adopt_folder
from windrow.folders.checks import find_missing_days, find_stale_records
from windrow.folders.conversion import convert_folders, import_converted_folder
from windrow.folders.listing import select_raw_files, read_folders
from windrow.folders.merging import (
    compact_folders,
    consolidate_folders,
    consolidate_latest_snapshots,
    flag_keyed_folders,
    dedup_folder_records,
)
from windrow.folders.records import read_records
from windrow.folders.resuming import FolderStores
from windrow.functions import csv_text
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.plans.requests import get_windows_to_fetch
from windrow.sources.tables import SCHEMAS, read_table
from windrow.storage.table import Table

_FOLDER_FILES = {
    "raw/share_float/share_float_20240101_20240107.csv": (
        "ts_code,float_date,float_share,note\n001,20240103.0,1\n001,20240103,2,kept\nbad,1,2,3,4\n"
    ),
    "raw/share_float/share_float_20240108_20240114.csv": "",
    "raw/share_float/notes.csv": "not,a,window\n",
    "state/share_float.json": '{"last_end_date": "20240114"}',
}


def _files(spark, contents):
    return make_df(spark, "folder_id bigint, path string, content string", contents)


@pytest.fixture
def folder_on_disk(spark, tmp_path):
    for path, content in _FOLDER_FILES.items():
        (tmp_path / "old 股%20" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old 股%20" / path).write_text(content)
    return read_folders(spark, str(tmp_path / "old 股%20"))


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(6)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "股", "𠀀"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]
    records = transform(csv_text.split_records(col("text")), csv_text.split_fields)
    parsed = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text",
        transform(records, lambda fields: transform(fields, csv_text.unquote)),
        exists(records, csv_text.has_unclosed_quote),
    )
    for text, actual, unclosed in parsed.collect():
        *expected, last = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        assert unclosed == (last != ["end"]), text
        assert (actual[:-1] if unclosed else actual) == expected, text


def test_long_fields_and_files_are_not_truncated(spark):
    resume = '行,\n""' * 200_000
    content = f'name,resume\na,"{resume}"\n' + "b,x\n" * 50_000
    records = read_records(_files(spark, [(1, "f", content)]), OFFICERS).sound
    assert records.agg(count("*"), F.max(length("resume"))).first() == (50_001, 800_000)


def test_malformed_records_are_numbered_and_quarantined(spark):
    content = (
        '\N{BYTE ORDER MARK}name,title\r\n\r\nNA\r\na,b,c\r\n"x\ny",\r\nz,"open\r\nrest'
    )
    records = read_records(_files(spark, [(1, "f", content)]), OFFICERS)
    valid_rows = collect_tuples(records.sound, "record_no", "name", "title")
    assert valid_rows == [(1, "NA", None), (3, "x\ny", None)]
    assert collect_tuples(records.malformed, "record_no", "fault", "record") == [
        (2, "too_many_fields", "a,b,c"),
        (4, "unclosed_quote", 'z,"open\r\nrest'),
    ]


def test_key_column_in_any_header_enables_dedup_for_whole_folder(spark, tmp_path):
    keyless_csv = "float_share\n1\n1\n"
    first, second = (f"raw/share_float/share_float_{name}.csv" for name in "ab")
    contents = [
        (1, first, keyless_csv),
        (2, first, keyless_csv),
        (2, second, "ts_code\n"),
        (3, first, ""),
    ]
    curated = consolidate_folders(_files(spark, contents), UNLOCKS, str(tmp_path))
    assert collect_tuples(curated, "folder_id", "record_no") == [(1, 1), (1, 2), (2, 2)]
    partitions = sorted(path.name for path in tmp_path.glob("curated/folder_id=*"))
    assert partitions == ["folder_id=1", "folder_id=2"]


def test_consolidation_returns_same_rows_after_compaction(spark, awkward_dir, tmp_path):
    files = read_table(spark, awkward_dir, "folder_files")
    before = consolidate_folders(files, UNLOCKS, str(tmp_path / "before"))
    compact_folders(files, UNLOCKS, str(tmp_path / "after"))
    compacted = Table(spark, str(tmp_path / "after" / "compacted")).read()
    folders = flag_keyed_folders(
        read_records(select_raw_files(files, [UNLOCKS]), UNLOCKS)
    )
    after = dedup_folder_records(compacted, folders, UNLOCKS)
    assert collect_tuples(after, *before.columns) == collect_tuples(before)
    assert not Table(spark, str(tmp_path / "after" / "quarantine")).read().isEmpty()


def test_reports_stale_weekly_record_overriding_corrected_first_day(spark):
    def make_file(end, modified_day, share):
        return {
            "folder_id": 1,
            "path": f"raw/share_float/share_float_20240101_{end}.csv",
            "modified_at": datetime(2024, 2, modified_day),
            "content": f"{','.join(UNLOCKS.fields)}\nA,,20240101,h,,{share},\nB,,20240101,h,,1,\n",
        }

    files = make_df(
        spark,
        SCHEMAS["folder_files"],
        [make_file("20240107", 1, 5), make_file("20240101", 2, 6)],
    )
    stale_rows = collect_tuples(
        find_stale_records(files, UNLOCKS), "ts_code", "kept_path", "differing_fields"
    )
    assert stale_rows == [
        ("A", "raw/share_float/share_float_20240101_20240107.csv", "float_share")
    ]


def test_reads_folders_from_disk(folder_on_disk):
    assert collect_tuples(folder_on_disk, "path", "content") == sort_rows(
        _FOLDER_FILES.items()
    )
    assert folder_on_disk.select("folder_id").distinct().count() == 1


@pytest.mark.parametrize("file_per_window", [False, True])
def test_later_requests_skip_converted_windows(
    spark, folder_on_disk, tmp_path, file_per_window
):
    manifest = convert_folders(folder_on_disk, str(tmp_path / "new"), file_per_window)
    raw = Table(spark, str(tmp_path / "new" / "raw")).read()
    assert collect_tuples(raw, "record_no", "ts_code", "float_date", "float_share") == [
        (1, "001", "20240103", 1.0),
        (2, "001", "20240103", 2.0),
    ]
    request = {"store_id": manifest.first().store_id, "dataset": UNLOCKS.name}
    request.update(request_id=1, start_date="20240101", end_date="20240121")
    pending = get_windows_to_fetch(
        make_df(spark, SCHEMAS["load_requests"], [request]), manifest
    )
    assert collect_tuples(pending, *WINDOW_BOUNDS) == [(jan(15), jan(21))]


def _build_adopted_store(files, store):
    adopt_folder(store, files, UNLOCKS)
    return store


def _build_converted_store(files, store):
    convert_folders(files, f"{store.root}-converted")
    return import_converted_folder(f"{store.root}-converted", store, UNLOCKS)


def _build_extracted_store(files, store):
    shared_stores = FolderStores(store.spark, f"{store.root}-shared", UNLOCKS)
    shared_stores.adopt(files)
    return shared_stores.as_store(store.store_id, store.root)


@pytest.mark.parametrize(
    "take_over", [_build_adopted_store, _build_converted_store, _build_extracted_store]
)
def test_store_continues_from_migrated_folder_state(
    spark, folder_on_disk, tmp_path, take_over
):
    empty_store = Store(
        spark, str(tmp_path / "store"), store_id=folder_on_disk.first().folder_id
    )
    store = take_over(folder_on_disk, empty_store)
    assert store.state(UNLOCKS).last_end_date == jan(14)

    new_row = {
        "row_seq": 1,
        "ts_code": "002",
        "float_date": "20240116",
        "float_share": 3.0,
    }
    source = TableSource(make_df(spark, UNLOCKS.schema(), [new_row]))
    summary = load_events(store, source, UNLOCKS, jan_range(1, 21))
    assert (summary.window_count, summary.file_count) == (3, 1)
    consolidate(store, UNLOCKS)
    curated = collect_tuples(
        store.curated_events(UNLOCKS), "ts_code", "float_share", "note"
    )
    assert curated == [("001", 2.0, "kept"), ("002", 3.0, None)]


def test_each_folder_resumes_from_its_own_high_water_mark(spark, tmp_path, caplog):
    def raw_path(stem):
        return f"raw/share_float/share_float_{stem}.csv"

    week_path = raw_path("20240101_20240107")
    state_path = "state/share_float.json"
    contents = [
        *[
            (folder_id, week_path, "ts_code,float_date,Path,my note\nA,20240102,p,n\n")
            for folder_id in (1, 2)
        ],
        (1, state_path, '{"last_end_date": "20240109"}'),
        (2, state_path, '{"last_end_date": "2024'),
        (2, raw_path("backup"), "ts_code,float_date,float_share\nA,20240110,7\n"),
        (3, "notes.csv", ""),
    ]
    rows = [
        {
            "row_seq": day,
            "folder_id": folder_id,
            "ts_code": "A",
            "float_date": f"202401{day:02d}",
        }
        for folder_id in (1, 2, 4)
        for day in (2, 8, 10, 20)
    ]
    stores = FolderStores(spark, str(tmp_path / "shared"), UNLOCKS)
    stores.adopt(_files(spark, contents))
    findings = collect_tuples(
        stores.marks.read(), "folder_id", "finding", "files_lacking_key"
    )
    assert findings == [(1, "mark_ahead", 1), (2, "damaged_state", 2), (3, None, 0)]
    assert "1 folder(s) with mark_ahead" in caplog.text

    for last_day in (14, 20):
        stores.resume(
            make_df(spark, SCHEMAS["folder_feed"], rows), jan_range(1, last_day)
        )
    curated = stores.consolidate()
    assert collect_tuples(curated, "folder_id", "path", "origin") == [
        *[(1, week_path, "old"), (1, raw_path("20240110_20240114"), "new")],
        *[(1, raw_path("20240115_20240120"), "new"), (2, week_path, "old")],
        *[
            (2, raw_path("20240108_20240114"), "new"),
            (2, raw_path("20240115_20240120"), "new"),
        ],
        (2, raw_path("backup"), "old"),
    ]
    assert {"p", "n"} <= set(curated.where(col("path") == week_path).first())
    assert set(collect_tuples(stores.marks.read(), "last_end_date")) == {(jan(20),)}

    store = stores.as_store(2, str(tmp_path / "own"))
    consolidate(store, UNLOCKS)
    shared_rows = collect_tuples(curated.where("folder_id = 2"), *UNLOCKS.fields)
    assert collect_tuples(store.curated_events(UNLOCKS), *UNLOCKS.fields) == shared_rows


def test_flags_missing_days_behind_high_water_mark(spark):
    stems = ["20240101_20240103", "20240106_20240107", "20240110_20240110"]
    contents = [
        (f, f"raw/share_float/share_float_{s}.csv", "") for s in stems for f in (1, 2)
    ]
    contents += [
        (folder_id, "state/share_float.json", f'{{"last_end_date": "{last_end_date}"}}')
        for folder_id, last_end_date in ((1, "20240107"), (2, "20240112"))
    ]
    gaps = find_missing_days(_files(spark, contents))
    assert collect_tuples(
        gaps, "folder_id", "gap_start", "gap_days", "behind_mark"
    ) == [
        *[(1, jan(4), 2, True), (1, jan(8), 2, False)],
        *[(2, jan(4), 2, True), (2, jan(8), 2, True), (2, jan(11), 2, True)],
    ]


def test_uses_only_latest_snapshot_even_if_empty(spark, tmp_path):
    old, new, undated = (
        f"raw/stock_basic/stock_basic_{n}.csv" for n in (20240101, 20240102, "x")
    )
    old_csv = "ts_code,name\nA,old\nB,old\n"
    contents = [
        (1, old, old_csv),
        (1, new, "ts_code,name\nA,first\nA,last\n"),
        (1, undated, old_csv),
    ]
    files = _files(spark, [*contents, (2, old, old_csv), (2, new, "")])
    current = consolidate_latest_snapshots(files, SECURITIES, str(tmp_path))
    assert collect_tuples(current, "folder_id", "run_date", "ts_code", "name") == [
        (1, jan(2), "A", "last")
    ]


def test_adopts_parquet_folder_with_conflicting_schemas(spark, tmp_path):
    raw_dir = tmp_path / "old" / "raw" / "share_float"
    raw_dir.mkdir(parents=True)
    paths = [
        raw_dir / f"share_float_2024010{day}_2024010{day}.parquet"
        for day in range(1, 5)
    ]
    pd.DataFrame({"ts_code": ["001", "001"], "float_share": [1, 2]}).to_parquet(
        paths[0]
    )
    pd.DataFrame({"float_share": [0.5], "ts_code": [None]}).to_parquet(paths[1])
    pd.DataFrame().to_parquet(paths[2])
    paths[3].write_bytes(b"PAR1 cut off")

    store = Store(spark, str(tmp_path / "store"))
    adopt_folder(store, read_folders(spark, str(tmp_path / "old"), "parquet"), UNLOCKS)
    consolidate(store, UNLOCKS)
    curated = store.curated_events(UNLOCKS)
    assert collect_tuples(curated, "ts_code", "float_share") == [
        (None, 0.5),
        ("001", 2.0),
    ]
    assert collect_tuples(store.entries(UNLOCKS), "window_start") == [
        (jan(1),),
        (jan(2),),
        (jan(3),),
    ]
    quarantine = Table(spark, f"{store.root}/quarantine/share_float").read()
    assert collect_tuples(quarantine, "window_start", "fault") == [
        (jan(4), "unreadable_file")
    ]
