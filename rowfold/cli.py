"""Command-line interface for running jobs, streaming feeds into tables, and loading from SQL scripts or a database."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from rowfold.jobs.catalog import discover_jobs
from rowfold.session import build_session
from rowfold.sources.databases import Database, extract_table
from rowfold.sources.datasets import read_table
from rowfold.sources.dumps import restore_dump
from rowfold.sources.insert_scripts import import_insert_scripts
from rowfold.streaming.feeds import read_feed
from rowfold.streaming.orders import (
    maintain_daily_area_orders,
    maintain_late_orders,
    maintain_order_mart,
)
from rowfold.streaming.scores import maintain_scores
from rowfold.streaming.sinks import Sink
from rowfold.streaming.stocks import maintain_latest_trends

# Stream name -> (function that starts the query, input feeds, static tables).
STREAMS = {
    "order_mart": (maintain_order_mart, ["order_heads"], []),
    "daily_area_orders": (maintain_daily_area_orders, ["order_heads"], ["shops"]),
    "late_orders": (maintain_late_orders, ["order_heads", "order_receipts"], []),
    "latest_trends": (maintain_latest_trends, ["stocks"], []),
    "scores": (maintain_scores, ["score_rows"], ["score_cols"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rowfold").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowfold", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="arguments of the job, such as out_dir=FOLDER",
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    output_group.add_argument(
        "--explain", action="store_true", help="show the plan of the result"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument("table_dir")
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )
    stream_parser.add_argument(
        "--partitions", type=int, help="shuffle and state partitions"
    )

    import_parser = add_command("import", _import)
    import_parser.add_argument("scripts", help="a script file, or a folder of them")
    import_parser.add_argument("table", help="the table that the statements name")
    import_parser.add_argument("schema", help="for example 'id INT, note STRING'")
    import_parser.add_argument("table_dir")
    import_parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="keep unreadable statements here instead of failing",
    )

    restore_parser = add_command("restore", _restore)
    restore_parser.add_argument("dump", help="a dump file, or a folder of them")
    restore_parser.add_argument("database_dir")
    restore_parser.add_argument("tables", nargs="*", help="restore only these tables")

    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument("table")
    extract_parser.add_argument(
        "split_by", help="an indexed column by which to divide the work"
    )
    extract_parser.add_argument("table_dir")
    extract_parser.add_argument("--connections", type=int, default=8)
    extract_parser.add_argument(
        "--even",
        action="store_true",
        help="split an evenly spread number or date by its bounds",
    )
    return parser


def _list(options: Namespace) -> None:
    """List the available jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a job on a data directory."""
    job = discover_jobs()[options.job]
    job_kwargs = dict(
        _parse_job_argument(job, argument) for argument in options.settings
    )
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.explain:
        result.explain("formatted")
    elif options.save:
        result.write.parquet(options.save)
    elif result.columns:
        result.show(options.rows, truncate=False)


def _stream(options: Namespace) -> None:
    """Incrementally update a table as files arrive in a data directory's feeds."""
    spark = build_session(options.master)
    start_query, feed_names, table_names = STREAMS[options.stream]
    streams = [
        read_feed(spark, f"{options.data_dir}/{name}.parquet", name)
        for name in feed_names
    ]
    static_tables = [read_table(spark, options.data_dir, name) for name in table_names]
    start_query(
        *streams,
        *static_tables,
        Sink(options.table_dir, options.every, options.partitions),
    ).awaitTermination()


def _import(options: Namespace) -> None:
    """Load a table from SQL INSERT scripts."""
    spark = build_session(options.master)
    loaded_df = import_insert_scripts(
        spark,
        options.scripts,
        options.table,
        options.schema,
        options.table_dir,
        quarantine=options.quarantine,
    )
    print(f"{loaded_df.count()} rows stored at {options.table_dir}")


def _restore(options: Namespace) -> None:
    """Restore database tables from dump files and summarize any parse errors."""
    restored = restore_dump(
        build_session(options.master),
        options.dump,
        options.database_dir,
        options.tables or None,
    )
    for name, table in restored.tables.items():
        print(f"{name}: {table.read().count()} rows stored at {table.location}")
    restored.unreadable.groupBy("problem").count().show(truncate=False)


def _extract(options: Namespace) -> None:
    """Load a table from the database configured by the DB_* environment variables."""
    spark = build_session(options.master)
    database = Database.from_environment()
    loaded_df = extract_table(
        spark,
        database,
        options.table,
        options.split_by,
        options.table_dir,
        options.connections,
        options.even,
    )
    print(f"{loaded_df.count()} rows stored at {options.table_dir}")


def _parse_job_argument(job: Callable, argument: str) -> tuple[str, Any]:
    """Parse name=value into a keyword argument for ``job``. Numbers, booleans and mappings use JSON syntax."""
    name, _, value = argument.partition("=")
    optional_params = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in optional_params:
        raise SystemExit(
            f"{job.__name__} has no setting {name!r}; it has: {', '.join(optional_params) or 'none'}"
        )
    parsers = {"str": str, "str | None": str, "date": date.fromisoformat}
    try:
        return name, parsers.get(optional_params[name].annotation, json.loads)(value)
    except ValueError as error:
        raise SystemExit(
            f"{name} must be of type {optional_params[name].annotation}, not {value!r}"
        ) from error
