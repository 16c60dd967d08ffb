"""Supply-chain analytics and risk models on Spark. Commands exit with status 1 if their input is rejected."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import partial
from typing import NamedTuple, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from stockwright.analytics.views import register_views, run_sql
from stockwright.ml.tasks import TASKS
from stockwright.ml.training import train_models
from stockwright.plans.catalog import sort_for_display, named_queries
from stockwright.quality.validation import validate
from stockwright.session import build_session
from stockwright.sources.csv_files import write_csv
from stockwright.sources.extracts import read_table, read_tables, register_tables
from stockwright.sources.store import Store
from stockwright.streaming.orders import csv_ingest_stream
from stockwright.streaming.sink import run_available_now
from stockwright.warehouse import (
    build,
    dashboard,
    database,
    deliveries,
    export,
    load,
    orders,
    removal,
)

Arguments = argparse.Namespace
FOLDER_HELP = {
    "input": "data folder with <table>.csv or <table>.parquet, or the root of a store",
    "landing": "folder that CSV files are delivered to",
    "store": "root folder of the stored tables",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    return args.run(build_session(dict(args.conf)), args) or 0


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    query = named_queries()[args.name]
    result = query(spark, args.input, **_parse_query_arguments(query, dict(args.param)))
    _output_result(
        (
            sort_for_display(args.name, result)
            if args.sorted or not args.output
            else result
        ),
        args,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the six tables and three views."""
    register_tables(spark, args.input)
    register_views(spark)
    _output_result(run_sql(spark, args.text, _parse_sql_parameters(args)), args)


def _dashboard_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the datasets written by dashboard_refresh."""
    _output_result(
        dashboard.Dashboard(Store(spark, args.store)).sql(
            args.text, _parse_sql_parameters(args)
        ),
        args,
    )


def _validate(spark: SparkSession, args: Arguments) -> int:
    """Validate the six extracts and write a report."""
    issues = validate(read_tables(spark, args.input), args.report)
    _print_records(issues)
    return 1 if issues else 0


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the six extracts into a store."""
    _print_records(
        load.load_extracts(
            Store(spark, args.store), read_tables(spark, args.input), args.replace
        )
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append the orders in po_export_lines to a store."""
    lines = read_table(spark, args.input, "po_export_lines")
    _output_result(
        deliveries.append_delivery(Store(spark, args.store), lines, args.strict), args
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the purchase-order CSV files that have landed since the last run."""
    run_available_now(csv_ingest_stream(Store(spark, args.store), args.landing))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge po_changes into the stored orders and update the monthly delivery table."""
    store = Store(spark, args.store)
    if not store.current().has(orders.MONTHLY_DELIVERY):
        orders.track_monthly_delivery(store)
    orders.replay_order_changes(
        store, read_table(spark, args.input, "po_changes"), args.batches
    )


def _remove_parts(spark: SparkSession, args: Arguments) -> None:
    """Delete the parts in part_removals from a store."""
    _output_result(
        removal.remove_parts(
            Store(spark, args.store), read_table(spark, args.input, "part_removals")
        ),
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the given tables in a store."""
    with Store(spark, args.store).commit() as version:
        for name in args.tables:
            version.compact(name)


def _export(spark: SparkSession, args: Arguments) -> int:
    """Write the six tables as CSV and audit the files."""
    audits = export.export_csv(spark, read_tables(spark, args.input), args.output)
    _print_records(audits)
    return 1 if audits[-1].mismatched_rows else 0


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the stored tables to a relational database."""
    target = database.Database(args.url, dict(args.property), args.connections)
    _print_records(
        database.publish_tables(
            spark, target, read_tables(spark, args.store), args.replace
        )
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the models."""
    tasks = [TASKS[name] for name in args.task or TASKS]
    tables = read_tables(
        spark, args.input, *(name for task in tasks for name in task.tables)
    )
    for run in train_models(tasks, tables, args.output):
        print(json.dumps({"task": run.task.name, **run.report}))


def _bootstrap(spark: SparkSession, args: Arguments) -> int:
    """Populate an empty store and train the models."""
    read_extracts = partial(read_tables, spark, args.input)
    action = build.bootstrap(
        Store(spark, args.store),
        read_extracts,
        args.output,
        args.force,
        args.skip_models,
    )
    print(json.dumps({"action": action}))
    return 1 if action == build.REJECTED else 0


def _build(spark: SparkSession, args: Arguments) -> int:
    """Validate and load the extracts, then train both models."""
    try:
        results = build.run_build(
            Store(spark, args.store),
            read_tables(spark, args.input),
            args.output,
            args.skip_load,
        )
    except build.BuildFailed as exc:
        _print_records(exc.results)
        print(exc, file=sys.stderr)
        return 1
    _print_records(results)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockwright", description=__doc__)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *folders: str, outputs_rows: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_HELP[folder]
            )
        if outputs_rows:
            subparser.add_argument(
                "--output",
                help="new folder for the result; without it the first rows are shown",
            )
            subparser.add_argument(
                "--format", choices=["parquet", "csv", "json"], default="parquet"
            )
        return subparser

    subparser = add_command("query", _query, "input", outputs_rows=True)
    subparser.add_argument("name", choices=named_queries(), metavar="NAME")
    subparser.add_argument(
        "--sorted",
        action="store_true",
        help="write the rows in the order they are shown in",
    )
    _add_key_value_option(
        subparser,
        "--param",
        "an argument of the query, such as region, root_part_id or po_ids=A,B",
    )
    for name, handler, folder in (
        ("sql", _sql, "input"),
        ("dashboard-sql", _dashboard_sql, "store"),
    ):
        subparser = add_command(name, handler, folder, outputs_rows=True)
        subparser.add_argument("text")
        _add_key_value_option(subparser, "--param", "the text for a :name marker")
        _add_key_value_option(subparser, "--number", "the number for a :name marker")
    subparser = add_command("validate", _validate, "input")
    subparser.add_argument("--report", required=True, help="text file for the findings")
    subparser = add_command("load", _load, "input", "store")
    subparser.add_argument(
        "--replace",
        action="store_true",
        help="replace the stored tables instead of adding to them",
    )
    subparser = add_command("append", _append, "input", "store", outputs_rows=True)
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable order or promised date",
    )
    add_command("ingest", _ingest, "landing", "store")
    subparser = add_command("merge", _merge, "input", "store")
    subparser.add_argument(
        "--batches",
        type=int,
        default=1,
        help="commit the feed in this many spans of time",
    )
    add_command("remove-parts", _remove_parts, "input", "store", outputs_rows=True)
    add_command("compact", _compact, "store").add_argument("tables", nargs="+")
    add_command("export", _export, "input", "output")
    subparser = add_command("publish", _publish, "store")
    subparser.add_argument("--url", required=True, help="JDBC URL")
    subparser.add_argument(
        "--connections", type=int, default=database.Database.connections
    )
    subparser.add_argument(
        "--replace",
        action="store_true",
        help="replace the database's rows instead of adding to them",
    )
    _add_key_value_option(subparser, "--property", "a JDBC connection property")
    subparser = add_command("train", _train, "input", "output")
    subparser.add_argument(
        "--task", choices=TASKS, action="append", help="train only this model"
    )
    subparser = add_command("bootstrap", _bootstrap, "input", "store", "output")
    subparser.add_argument(
        "--force", action="store_true", help="load even if the store is populated"
    )
    subparser.add_argument("--skip-models", action="store_true", help="do not train")
    subparser = add_command("build", _build, "input", "store", "output")
    subparser.add_argument(
        "--skip-load", action="store_true", help="train straight from the extracts"
    )
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_sql_parameters(args: Arguments) -> dict[str, object]:
    numeric_params = {
        name: int(text) if text.lstrip("-").isdigit() else Decimal(text)
        for name, text in args.number
    }
    return dict(args.param) | numeric_params


def _parse_query_arguments(
    query: Callable, raw_params: dict[str, str]
) -> dict[str, object]:
    """Parse each ``--param`` as a number, boolean, comma-separated list or string, based on the query's type hints."""
    type_hints = get_type_hints(query)
    if unknown := set(raw_params) - (set(type_hints) - {"spark", "folder", "return"}):
        raise SystemExit(
            f"{query.__name__} takes no parameter {', '.join(sorted(unknown))}."
        )
    converters = {
        int: int,
        float: float,
        bool: lambda text: json.loads(text.lower()),
        list[str] | None: lambda text: text.split(","),
    }
    return {
        name: converters.get(type_hints[name], str)(text)
        for name, text in raw_params.items()
    }


def _output_result(result: DataFrame, args: Arguments) -> None:
    if not args.output:
        result.show(truncate=60)
    elif args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.format(args.format).save(args.output)


def _print_records(records: Iterable[NamedTuple]) -> None:
    for record in records:
        print(json.dumps(record._asdict()))
