"""Generators for small test tables that consist mostly of edge cases.

All names, codes and corrupt files are synthetic. Values are drawn from short lists, so duplicate
keys are common, and a single hot key accounts for a third of the share unlock table.
"""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from windrow.sources.tables import SCHEMAS

INVALID_DATES = [
    *(
        None,
        "",
        "2023-05-17",
        "20230517.0",
        " 20230517",
        "20230517\n",
        "20230230",
        "00000000",
    ),
    *("00000101", "2023051", "202305170", "２０２３０５１７", "+2023051", "2023051T"),
]
_BOUNDARY_DATES = [
    "20181231",
    "20190101",
    "20200229",
    "20230630",
    "20241231",
    "20250101",
    "20250314",
]
_CODES = [
    None,
    "",
    "1.sh",
    "1.SH ",
    "ß.SH",
    "7.SH\n",
    *(f"{n}.SH" for n in range(1, 13)),
]
_NAMES = [
    None,
    "",
    " ",
    "甲",
    " 甲",
    "甲 乙",
    "甲\N{IDEOGRAPHIC SPACE}乙",
    "Ａｂ（一）",
    "ab(一)",
    "𠀀",
    "～",
    "NA",
]
_TEXTS = [
    None,
    "",
    "null",
    " a ",
    'say "hi", twice',
    "a\r\nb",
    "a\rb",
    "a\n",
    "\\",
    '\\"',
    "#",
    "𠀀",
]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    1.0,
    5.0,
    5.0,
    100.0,
    100.5,
    2.0**40,
]
_PULL_TIMESTAMPS = [
    datetime(2019, 1, 1, 15, 59, 59),
    datetime(2022, 9, 14, 16),
    datetime(2022, 9, 15, 3),
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 12, 30, 20),
]
_DATASETS = ["stk_managers", "share_float"]

_STATE_FILES = [
    '{"last_end_date": "20230105", "windows": 3, "rows": 40}',
    ' {"last_end_date": "20991231", "extra": [1, {"a": "}"}]}\n',
    '{"last_end_date": null, "rows": -1}',
    '{"last_end_date": "", "windows": 0}',
    "{}",
    '{"last_end_date": "20230105"',
    '{"last_end_date": "20230105"} trailing',
    '{"last_end_date": "20230105"}}',
    '{"rows": 1}, {"rows": 2}',
    '{"last_end_date": 20230105}',
    '{"last_end_date": "20230230"}',
    '{"last_end_date": "20230105", "windows": "3"}',
    '{"last_end_date": "20230105", "windows": 3.5}',
    '{"last_end_date": "20230105", "rows": null}',
    '{"last_end_date": "20230105", "rows": true}',
    "{'last_end_date': '20230105'}",
    '[{"last_end_date": "20230105"}]',
    "null",
    "",
]


def write_edge_case_tables(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write all edge-case tables to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    generators = {
        "stock_basic": _generate_securities,
        "stock_company": _generate_companies,
        "stk_managers": _generate_announcements,
        "share_float": _generate_unlocks,
        "folder_files": _files,
        "load_requests": _generate_load_requests,
        "load_manifest": _generate_manifest_entries,
        "call_log": _generate_call_log,
        "events": _generate_events,
        "folder_feed": _generate_folder_feed,
    }
    for name, generate_rows in generators.items():
        rows = [] if empty else list(generate_rows(rng))
        rng.shuffle(rows)
        id_column = SCHEMAS[name].split()[0].strip("`")
        rows_with_ids = [{id_column: 3 * i + 1, **row} for i, row in enumerate(rows)]
        rng.shuffle(rows_with_ids)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows_with_ids),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_fields(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_date_string(rng: random.Random) -> str | None:
    typical_date = date(2022, 8, 1) + timedelta(
        days=rng.choice([0, 1, 2, 29, 30, 45, 90, 91, 180, 225])
    )
    return rng.choice(
        [
            rng.choice(INVALID_DATES),
            rng.choice(_BOUNDARY_DATES),
            *[f"{typical_date:%Y%m%d}"] * 4,
        ]
    )


def _random_published_at(rng: random.Random) -> datetime:
    cutoffs = [
        datetime(2021, 12, 15, 16),
        datetime(2023, 6, 9, 16),
        datetime(2024, 1, 1),
    ]
    timestamp = rng.choice([*cutoffs, datetime(2024, 7, 1), datetime(2022, 8, 31, 16)])
    return timestamp - timedelta(microseconds=rng.choice([0, 1]))


def _generate_securities(rng: random.Random) -> Iterator[dict]:
    for _ in range(130):
        yield {
            **_random_fields(
                rng, ts_code=_CODES, symbol=["0001", "", None], name=["甲"] * 4 + [None]
            ),
            **_random_fields(
                rng,
                industry=["矿"] * 4 + ["药", "", None],
                list_status=["L"] * 4 + ["l", None],
            ),
            **_random_fields(rng, area=_TEXTS, pulled_at=_PULL_TIMESTAMPS),
            "list_date": _random_date_string(rng),
        }


def _generate_companies(rng: random.Random) -> Iterator[dict]:
    for _ in range(150):
        yield {
            **_random_fields(
                rng, ts_code=_CODES, exchange=["SSE", "SZSE", "BSE", "BSE", "sse", None]
            ),
            **_random_fields(
                rng,
                reg_capital=[math.nan, math.nan, None, math.inf, 1e-7],
                employees=[7, 7, None],
            ),
            **_random_fields(
                rng,
                chairman=["甲"] * 30 + _TEXTS,
                business_scope=["采矿"] * 30 + _TEXTS,
            ),
            "pulled_at": rng.choice(_PULL_TIMESTAMPS),
        }
    yield {"ts_code": "1.SH", "exchange": "OTC", "pulled_at": datetime(2020, 1, 1)}


def _generate_announcements(rng: random.Random) -> Iterator[dict]:
    for _ in range(1500):
        row = {
            **_random_fields(
                rng, ts_code=_CODES, name=_NAMES, title=[None, "", "董事"]
            ),
            **{
                name: _random_date_string(rng)
                for name in ("ann_date", "begin_date", "end_date")
            },
        }
        for _ in range(rng.choice([1, 1, 2])):
            non_key_fields = _random_fields(rng, gender=["M", "F", None], resume=_TEXTS)
            yield {**row, **non_key_fields, "published_at": _random_published_at(rng)}


def _generate_unlocks(rng: random.Random) -> Iterator[dict]:
    def generate_versions(count: int, **overrides: str | None) -> Iterator[dict]:
        key = _random_fields(
            rng, ts_code=_CODES, holder_name=_NAMES, share_type=[None, "", "A"]
        )
        key.update(
            ann_date=rng.choice([None, "", "x", "20180101"]),
            float_date=_random_date_string(rng),
        )
        for _ in range(count):
            amounts = _random_fields(rng, float_share=_AMOUNTS, float_ratio=_AMOUNTS)
            yield {
                **key,
                **amounts,
                **overrides,
                "published_at": _random_published_at(rng),
            }

    for _ in range(3500):
        yield from generate_versions(rng.choice([1, 2, 3]))
    yield from generate_versions(
        6200, ts_code="1.SH", holder_name="甲", share_type=None, float_date="20220915"
    )
    # A week whose row count is exactly the split threshold, including some late-arriving rows.
    for day in range(18, 23):
        for _ in range(100):
            yield from generate_versions(11, float_date=f"202406{day}")


def _random_csv_file(rng: random.Random, headers: list[str]) -> str:
    header = rng.choice(headers).split(",")
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 12])):
        record = [_random_csv_field(rng, name) for name in header]
        writer.writerow(
            rng.choice([record] * 6 + [record[:-1] or record, [*record, ""]])
        )
        buffer.write(rng.choice(["", "", "", line_terminator]))
    suffix = rng.choice(["", "", "", '1.SH,"never closed\n2.SH,x\n', '5" disk'])
    return (
        rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue() + suffix
    )


def _random_csv_field(rng: random.Random, column: str) -> str | None:
    if column.endswith("_date"):
        return rng.choice(
            ["20230101", "20230101.0", "20230201", "", ".0", "2023-01-01"]
        )
    if column in ("float_share", "float_ratio"):
        return rng.choice(["1.5", "2e3", "-4", "--", "", "1d", "NaN"])
    return rng.choice(
        _TEXTS if column in ("resume", "holder_name") else ["001", "NA", ""]
    )


def _files(rng: random.Random) -> Iterator[dict]:
    keyless_headers = ["float_share,float_ratio", "gender,resume"]
    headers = [
        "ts_code,ann_date,float_date,holder_name,share_type,float_share,float_ratio",
        "resume,end_date,begin_date,title,name,ann_date,ts_code,gender",
        "float_share,float_date,,𠀀,～,TS_CODE,～",
        "ts_code",
        *keyless_headers,
    ]
    stems = [
        "20230101_20230107",
        "20230101_20230101",
        "20230102_20230108",
        "20230109_20230103",
    ]
    stems += [
        "20230101",
        "20230101_20230230",
        "20230101-20230107",
        "backup",
        "",
        "𠀀",
        "～",
    ]
    for folder_id, state in enumerate(_STATE_FILES):
        contents = {
            f"state/{rng.choice(_DATASETS)}.json": state,
            "state/stock_basic.json": "{}",
        }
        for name in (*_DATASETS, "stock_basic", "other"):
            paths = [f"raw/{name}/{name}_{stem}.csv" for stem in stems]
            paths += [f"raw/{name}/old/{name}_x.csv", f"raw/{name}/{name}_x.csv.tmp"]
            paths += [f"raw/{name}/stock_company_x.csv", f"raw/{name}/{name}_x.CSV"]
            for path in rng.sample(paths, len(paths) if folder_id < 2 else 3):
                csv_text = _random_csv_file(
                    rng, keyless_headers if folder_id % 3 == 1 else headers
                )
                contents[path] = rng.choice([csv_text] * 8 + ["", "\n"])
        if folder_id == 5:
            contents["raw/share_float/share_float_20230101_20230101.csv"] = ""
            contents["raw/share_float/share_float_20230131_20230206.csv"] = "ts_code\n"
        for path, content in contents.items():
            modified_at = _PULL_TIMESTAMPS[len(content) % len(_PULL_TIMESTAMPS)]
            yield {
                "folder_id": folder_id,
                "path": path,
                "content": content,
                "modified_at": modified_at,
            }


def _generate_folder_feed(rng: random.Random) -> Iterator[dict]:
    def make_row(folder_id: int, float_date: str | None) -> dict:
        texts = _random_fields(
            rng, ts_code=["001", "NA", "", None], holder_name=["null", "", None]
        )
        amounts = _random_fields(
            rng, float_share=_AMOUNTS, ann_date=["20230101", "20230101.0", ""]
        )
        return {"folder_id": folder_id, "float_date": float_date, **texts, **amounts}

    for _ in range(1500):
        float_date = rng.choice(
            ["20230101", "20230105", "20230106", "20230201", _random_date_string(rng)]
        )
        yield make_row(rng.randrange(len(_STATE_FILES) + 2), float_date)
    # A week that reaches the split threshold; the folder already has a file for one of its days.
    yield from (make_row(5, rng.choice(["20221231", "20230101"])) for _ in range(5500))


def _generate_load_requests(rng: random.Random) -> Iterator[dict]:
    start_dates = [
        None,
        "",
        "20220801",
        "20220831",
        "20220912",
        "20220913",
        "20220230",
        "20221005",
    ]
    end_dates = [
        "20220901",
        "20220919",
        "20221005",
        "20221101",
        "20240229",
        "",
        None,
        "2022-10-05",
    ]
    for _ in range(150):
        yield {
            **_random_fields(
                rng,
                store_id=[1, 1, 2, 3, 99],
                dataset=_DATASETS * 6 + [None, "SHARE_FLOAT"],
            ),
            **_random_fields(
                rng,
                start_date=start_dates,
                end_date=end_dates,
                years=[None, 0, 1, 4, -1, 3000, -(2**31)],
            ),
            **_random_fields(
                rng, grain=[None, None, None, "day", "week", "month", "Day", ""]
            ),
            **_random_fields(
                rng, resume=[None, True, False], force=[None, False, False, True]
            ),
            "submitted_at": datetime(
                2022, 10, rng.randint(1, 20), rng.choice([15, 16])
            ),
        }


def _generate_manifest_entries(rng: random.Random) -> Iterator[dict]:
    for _ in range(400):
        start = date(2022, 8, 1) + timedelta(
            days=rng.choice([7 * rng.randrange(12), rng.randrange(400)])
        )
        yield {
            **_random_fields(
                rng, store_id=[1, 1, 1, 2, 3, 4, 5], dataset=[*_DATASETS, "other"]
            ),
            **_random_fields(
                rng,
                run_seq=[1, 2, 3, 5, 8],
                run_at=[datetime(2023, 1, 1), datetime(2024, 1, 1)],
            ),
            **_random_fields(
                rng, status=["loaded"] * 5 + ["skipped", "split", "failed", "LOADED"]
            ),
            **_random_fields(
                rng,
                rows_fetched=[None, -1, 0, 10, 100, 100, 6000],
                rows_written=[None, 0, 9],
            ),
            "window_start": start,
            "window_end": start
            + timedelta(days=rng.choice([-3, -1, 0, 0, 6, 6, 6, 6, 30, 70])),
        }


def _generate_call_log(rng: random.Random) -> Iterator[dict]:
    # The first burst starts in New York's DST gap; the second crosses a month boundary.
    burst_starts = [datetime(2023, 3, 12, 2, 59), datetime(2023, 4, 30, 23, 59)]
    for call_id in range(1200):
        delay = timedelta(
            milliseconds=100 * rng.randrange(1300), microseconds=rng.choice([0, 0, -1])
        )
        record = {
            **_random_fields(
                rng, store_id=[1] * 8 + [2, 3], attempt=[0, 1, 2, 5, 6, 7]
            ),
            **_random_fields(
                rng, latency_ms=[None, 5, 900], error=[None, "", "timeout"]
            ),
            "call_id": call_id,
            "entry_id": rng.randrange(400),
            "started_at": rng.choice(burst_starts) + delay,
        }
        yield from [record] * (700 if call_id == 0 else rng.choice([1, 1, 2]))


def _generate_events(rng: random.Random) -> Iterator[dict]:
    for _ in range(400):
        event_time = datetime(
            2024, 1, rng.choice([2, 3, 4, 5, 9, 10, 24, 26, 27]), rng.choice([0, 23])
        )
        yield {
            **_random_fields(
                rng,
                event_id=[1, 2],
                user_id=[None, *range(8)],
                event_type=[None, "", "view"],
            ),
            **_random_fields(
                rng, value=[None, math.nan, 1.0, 2.0], ts=[event_time] * 9 + [None]
            ),
        }
