"""Backfill, import, export or audit a store, or run a built-in job, from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame

from windrow.audits.stores import REPORTS, audit_store
from windrow.catalog import all_jobs
from windrow.datasets import EVENT_PRESETS, PRESETS
from windrow.folders.adoption import adopt_folder
from windrow.folders.listing import read_folders
from windrow.loads.backfill import BackfillOptions, backfill
from windrow.loads.changes import changes_since
from windrow.loads.export import export_curated
from windrow.loads.summary import summaries_to_df
from windrow.session import get_session
from windrow.sources.base import SourceError
from windrow.sources.calls import CallPolicy
from windrow.sources.client_source import ClientSource
from windrow.sources.table_source import TableSource
from windrow.sources.tables import read_table
from windrow.storage.files import FORMATS, exists, escape_glob, write_files
from windrow.storage.store import Store

_Options = TypeVar("_Options")

_STORE_HELP = "the folder of the raw, curated and state zones"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0 on success, 1 on a source error or 2 on an invalid request."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SourceError, ValueError) as error:
        print(f"windrow: {error}", file=sys.stderr)
        return 1 if isinstance(error, SourceError) else 2
    return 0


def _cmd_backfill(arguments: argparse.Namespace) -> None:
    arguments.datasets = _split_names(*arguments.datasets)
    arguments.exchanges = _split_names(*arguments.exchanges)
    arguments.grains = dict(arguments.grain)
    arguments.fields = {
        name: _split_names(field_list) for name, field_list in arguments.fields
    }
    options = _options_from_args(arguments, BackfillOptions)
    datasets = options.chosen_datasets()
    spark = get_session()
    if arguments.client:
        policy = _options_from_args(arguments, CallPolicy)
        sources = ClientSource(
            spark, arguments.client, policy, response_log=arguments.response_log
        )
    else:
        tables = {
            d.name: read_table(spark, arguments.data_dir, d.name) for d in datasets
        }
        sources = {name: TableSource(table) for name, table in tables.items()}
    store = Store(spark, arguments.store, arguments.format, gzip_csv=arguments.gzip_csv)
    summaries_to_df(spark, backfill(store, sources, options)).show(truncate=False)
    for dataset in datasets:
        if store.curated(dataset).exists():
            print(f"curated {dataset.name}: {store.curated(dataset).path}")


def _cmd_adopt(arguments: argparse.Namespace) -> None:
    extra_fields = {
        name: _split_names(field_list) for name, field_list in arguments.fields
    }
    datasets = BackfillOptions(fields=extra_fields).chosen_datasets()
    store = Store(get_session(), arguments.store, arguments.format)
    files = read_folders(
        store.spark, escape_glob(arguments.folder), arguments.folder_format
    )
    summaries = [adopt_folder(store, files, dataset) for dataset in datasets]
    summaries_to_df(store.spark, summaries).show(truncate=False)


def _cmd_export(arguments: argparse.Namespace) -> None:
    store = _open_existing_store(arguments)
    dataset = PRESETS[arguments.dataset]
    export_curated(store, dataset, arguments.folder, arguments.format)


def _cmd_changes(arguments: argparse.Namespace) -> None:
    store = _open_existing_store(arguments)
    dataset = PRESETS[arguments.dataset]
    bookmark = store.bookmark(dataset)
    _save_or_show(changes_since(store, dataset, arguments.since, bookmark), arguments)
    # Omit the bookmark for previews: they are truncated, so resuming from it would skip changes.
    print(
        f"bookmark: {bookmark}"
        if arguments.save
        else "--save gives all changes and a bookmark"
    )


def _cmd_audit(arguments: argparse.Namespace) -> None:
    store = _open_existing_store(arguments)
    _save_or_show(
        audit_store(store, arguments.report, _options_from_args(arguments, CallPolicy)),
        arguments,
    )


def _cmd_run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    job_kwargs = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if job_kwargs and "output_dir" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{arguments.job} writes no tables of its own; use --save for its result"
        )
    _save_or_show(job(get_session(), arguments.data_dir, **job_kwargs), arguments)


def _open_existing_store(arguments: argparse.Namespace) -> Store:
    store = Store(get_session(), arguments.store)
    if not exists(store.spark, store.root):
        raise ValueError(f"there is no store at {store.root}")
    return store


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        write_files(df, arguments.save, arguments.format)
    else:
        df.show()


def _cmd_list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windrow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    _add_backfill_arguments(
        subparsers.add_parser("backfill", help="load datasets into a store")
    )
    _add_adopt_arguments(
        subparsers.add_parser("adopt", help="take an output folder over into a store")
    )

    export_parser = subparsers.add_parser(
        "export", help="write a curated table as plain files"
    )
    export_parser.set_defaults(command=_cmd_export)
    export_parser.add_argument("store", help=_STORE_HELP)
    export_parser.add_argument("dataset", choices=PRESETS)
    export_parser.add_argument("folder", help="a new folder for the files")
    export_parser.add_argument("--format", choices=FORMATS, default="csv")

    changes_parser = subparsers.add_parser(
        "changes", help="list the events that loads have changed"
    )
    changes_parser.set_defaults(command=_cmd_changes)
    changes_parser.add_argument("store", help=_STORE_HELP)
    changes_parser.add_argument(
        "dataset", choices=[dataset.name for dataset in EVENT_PRESETS]
    )
    changes_parser.add_argument(
        "--since", type=int, default=0, help="the bookmark printed last time"
    )
    _add_output_arguments(changes_parser)

    audit_parser = subparsers.add_parser("audit", help="report on a store's past loads")
    audit_parser.set_defaults(command=_cmd_audit)
    audit_parser.add_argument("store", help=_STORE_HELP)
    audit_parser.add_argument("report", choices=REPORTS)
    audit_parser.add_argument(
        "--calls-per-minute", type=float, help="the budget that calls had to keep"
    )
    audit_parser.add_argument(
        "--attempts", type=int, help="that each request was given"
    )
    _add_output_arguments(audit_parser)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.set_defaults(command=_cmd_run)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of NAME.parquet tables"
    )
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables; by default, scratch"
    )
    _add_output_arguments(run_parser)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_cmd_list_jobs
    )
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="a new folder for the result; by default it is shown"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the saved result"
    )


def _add_adopt_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_cmd_adopt)
    parser.add_argument(
        "folder", help="what a single-machine loader wrote; it is only read"
    )
    parser.add_argument("store", help=_STORE_HELP)
    parser.add_argument("--folder-format", choices=FORMATS, default="csv")
    parser.add_argument(
        "--format", choices=FORMATS, default="csv", help="of the store's files"
    )
    parser.add_argument(
        "--fields",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="DATASET=A,B,C",
        help="columns to give the store even if no file has them",
    )


def _add_backfill_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_cmd_backfill)
    parser.add_argument("store", help=_STORE_HELP)
    parser.add_argument("--format", choices=FORMATS, default="csv")
    parser.add_argument(
        "--gzip-csv", action="store_true", help="compress new CSV files"
    )

    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="load from the NAME.parquet tables of this folder"
    )
    source_group.add_argument(
        "--client",
        type=pkgutil.resolve_name,
        metavar="MODULE:FACTORY",
        help="load from a service, through the client that this function makes",
    )

    scope_group = parser.add_argument_group("what to load")
    list_kwargs = {"nargs": "+", "default": []}
    scope_group.add_argument(
        "--datasets", help=f"some of {', '.join(PRESETS)}", **list_kwargs
    )
    scope_group.add_argument("--start-date", metavar="YYYYMMDD")
    scope_group.add_argument(
        "--end-date", metavar="YYYYMMDD", help="by default, the market's today"
    )
    scope_group.add_argument(
        "--years", type=int, help="the lookback when there is no start date"
    )
    scope_group.add_argument("--list-status", help="only securities with this status")
    scope_group.add_argument(
        "--exchanges", help="of company profiles; a later one wins", **list_kwargs
    )
    per_dataset_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    scope_group.add_argument("--fields", metavar="DATASET=A,B,C", **per_dataset_kwargs)

    load_group = parser.add_argument_group("how to load it")
    load_group.add_argument(
        "--grain", metavar="DATASET=day|week|month", **per_dataset_kwargs
    )
    load_group.add_argument(
        "--split-threshold", type=int, help="rows at which a window goes to days"
    )
    load_group.add_argument(
        "--resume", action="store_true", help="begin after the saved mark"
    )
    load_group.add_argument(
        "--force", action="store_true", help="replace windows that are stored"
    )
    load_group.add_argument(
        "--windows-per-commit", type=int, help="how often data and mark are saved"
    )
    load_group.add_argument(
        "--consolidate", action="store_true", help="rebuild curated event tables"
    )

    policy_group = parser.add_argument_group("how to call a service")
    policy_group.add_argument(
        "--calls-per-minute", type=float, help="0 turns pacing off"
    )
    policy_group.add_argument(
        "--attempts", type=int, help="per request, the first one included"
    )
    policy_group.add_argument("--base-delay", type=float, metavar="SECONDS")
    policy_group.add_argument("--max-delay", type=float, metavar="SECONDS")
    policy_group.add_argument("--lanes", type=int, help="tasks that call side by side")
    policy_group.add_argument(
        "--response-log", help="keep this run's responses here, for restarting it"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=")
    return key, value


def _split_names(*values: str) -> list[str]:
    """Split comma- or space-separated argument values into a flat list of names."""
    return " ".join(values).replace(",", " ").split()


def _options_from_args(
    arguments: argparse.Namespace, options_cls: type[_Options]
) -> _Options:
    """Build an options dataclass from the CLI arguments, using its defaults for unset fields."""
    arg_values = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(options_cls)
    }
    return options_cls(
        **{name: value for name, value in arg_values.items() if value is not None}
    )
