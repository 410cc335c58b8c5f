"""Build, refresh, query and export an online shop's data warehouse."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.exchange.adhoc import run_sql
from tillhouse.exchange.database import URL_SETTING, Database
from tillhouse.exchange.exports import export_csv, export_json_columns
from tillhouse.incremental.orders import apply_order_updates
from tillhouse.ingest.feeds import FEEDS, Feed, build_delivery_feeds
from tillhouse.ingest.loading import audit_files, warn_of_missing_decoder
from tillhouse.ingest.rejections import quarantine_rejected_values
from tillhouse.plans.builds import (
    ALL_TABLES,
    build_warehouse,
    rebuild_after_reload,
    refresh_marts,
    reload_valid_feeds,
    summarize_tables,
)
from tillhouse.plans.erasure import erase_customers
from tillhouse.schemas import SCHEMAS
from tillhouse.session import get_session
from tillhouse.sources.delivery import Delivery, FolderDelivery, packed_delivery
from tillhouse.storage.tables import Tables
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.catalog import STREAM_JOBS
from tillhouse.streaming.landing import read_table_stream

QUERY_PACKAGES = (
    "ingest",
    "marts",
    "plans",
    "exchange",
    "operators",
    "quality",
    "incremental",
    "reports",
    "mining",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of every package's ``queries`` module."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.run(options)


def _build(options: Namespace) -> None:
    """Load a delivery and derive the marts."""
    warehouse = _warehouse(options)
    build_warehouse(
        _get_delivery(options), warehouse, options.only, _get_feeds(options)
    )
    summarize_tables(warehouse, options.only).show(truncate=False)


def _reload(options: Namespace) -> None:
    """Load one table again, unless its files are missing or damaged, and rebuild the marts that depend on it."""
    warehouse = _warehouse(options)
    feed = _get_feeds(options)[options.table]
    (report,) = reload_valid_feeds(
        _get_delivery(options), warehouse, [feed], options.max_unreadable
    )
    if report.outcome != "replaced":
        found = (
            f"{report.file_count} files, {report.unreadable_files} of them unreadable"
        )
        raise SystemExit(f"{feed.table} is left as it was: its feed has {found}")
    rebuild_after_reload(warehouse, options.table)


def _refresh(options: Namespace) -> None:
    """Rebuild all marts; repeat with the same id to resume a stopped refresh."""
    refresh_marts(_warehouse(options), options.refresh_id)


def _audit(options: Namespace) -> None:
    """Store the state of every delivered file as the table file_load_audit, without loading any."""
    audit = _warehouse(options).replace(
        "file_load_audit",
        audit_files(_get_delivery(options), _get_feeds(options).values()),
    )
    audit.groupBy("target_table", "state").count().show(100, truncate=False)


def _quarantine(options: Namespace) -> None:
    """Store the delivered values that do not fit their columns as the table quarantined_values, without loading any."""
    losses = quarantine_rejected_values(
        _get_delivery(options), _warehouse(options), _get_feeds(options).values()
    )
    losses.filter("rejected_count > 0").show(100, truncate=False)


def _erase(options: Namespace) -> None:
    """Erase the customers whose ids a Parquet table lists, and print the old folders that must still be removed."""
    for folder in erase_customers(
        _warehouse(options), get_session().read.parquet(options.ids)
    ).left_to_remove:
        print(folder)


def _update(options: Namespace) -> None:
    """Apply a Parquet log of order changes to the orders and to the marts that depend on them."""
    updates = get_session().read.schema(SCHEMAS["order_updates"]).parquet(options.log)
    apply_order_updates(_warehouse(options), updates)


def _stream(options: Namespace) -> None:
    """Keep a table current from the files that land in one folder per input."""
    job = STREAM_JOBS[options.job](_warehouse(options))
    if len(options.folders) != len(job.inputs):
        raise SystemExit(
            f"{options.job} needs one folder for each of: {', '.join(job.inputs)}"
        )
    writer = job.writer(
        *(
            read_table_stream(get_session(), folder, table)
            for folder, table in zip(options.folders, job.inputs)
        )
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _compact(options: Namespace) -> None:
    """Merge a table's appended parts while nothing writes to it, and print the folders that it no longer needs."""
    warehouse = _warehouse(options)
    warehouse.compact(options.table)
    for path in warehouse.superseded(options.table):
        print(path)


def _list(options: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a named query on --data, or else on the warehouse, and store its result as a table of that name."""
    result = discover_queries()[options.name](
        get_session(), options.data or options.warehouse
    )
    _warehouse(options).replace(options.name, result).show()


def _sql(options: Namespace) -> None:
    """Run SQL over the warehouse's tables and show its first rows."""
    run_sql(_warehouse(options), options.text).show(options.rows, truncate=False)


def _export(options: Namespace) -> None:
    """Export a table as CSV files or column-oriented JSON shards, and print their path."""
    rows = _warehouse(options)[options.table]
    if options.json:
        print(export_json_columns(rows, options.folder, options.table))
    else:
        print(export_csv(rows, options.folder))


def _publish(options: Namespace) -> None:
    """Replace tables in the database named by the setting spark.tillhouse.jdbc.url."""
    for table in options.tables:
        _get_database(options).replace(table, _warehouse(options)[table])


def _fetch(options: Namespace) -> None:
    """Have that database answer SQL text, read the answer over several connections, and store it as a table."""
    _warehouse(options).replace(
        options.table, _get_database(options).query(options.text, options.split_by)
    ).show()


def _build_parser() -> ArgumentParser:
    located = ArgumentParser(add_help=False)
    located.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    located.add_argument(
        "--data",
        help="a folder of <table>.parquet to read where the warehouse lacks a table",
    )
    delivered = ArgumentParser(add_help=False, parents=[located])
    delivered.add_argument(
        "--delivery", required=True, help="the folder of delivered files"
    )
    delivered.add_argument(
        "--packed",
        action="store_true",
        help="it holds the tables text_files and binary_files",
    )
    delivered.add_argument(
        "--files",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATTERN"),
        help="other names for its files",
    )
    loading = ArgumentParser(add_help=False, parents=[delivered])
    loading.add_argument(
        "--all-columns",
        action="store_true",
        help="also keep the columns that no schema declares",
    )
    connected = ArgumentParser(add_help=False, parents=[located])
    connected.add_argument("--connections", type=int, default=Database.connections)

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    build = command(_build, loading)
    build.add_argument(
        "--only", nargs="+", choices=ALL_TABLES, default=ALL_TABLES, metavar="TABLE"
    )
    reload = command(_reload, loading)
    reload.add_argument("table", choices=FEEDS)
    reload.add_argument(
        "--max-unreadable",
        type=int,
        default=0,
        help="how many damaged files to put up with",
    )
    command(_audit, delivered).set_defaults(all_columns=False)
    command(_quarantine, delivered).set_defaults(all_columns=False)
    command(_erase, located).add_argument("ids")
    command(_refresh, located).add_argument("refresh_id")
    command(_update, located).add_argument("log")
    stream = command(_stream, located)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("folders", nargs="+")
    stream.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, catch up once and stop",
    )
    command(_compact, located).add_argument("table")
    command(_list)
    command(_query, located).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    sql = command(_sql, located)
    sql.add_argument("text")
    sql.add_argument("--rows", type=int, default=20)
    export = command(_export, located)
    export.add_argument("table")
    export.add_argument("folder")
    export.add_argument("--json", action="store_true")
    command(_publish, connected).add_argument("tables", nargs="*", default=ALL_TABLES)
    fetch = command(_fetch, connected)
    fetch.add_argument("table")
    fetch.add_argument("text")
    fetch.add_argument(
        "--split-by",
        help="a whole-number column of the answer; without it, one connection is used",
    )
    return parser


def _warehouse(options: Namespace) -> Warehouse:
    spark = get_session()
    return Warehouse(
        spark,
        options.warehouse,
        Tables(spark, options.data, all_columns=True) if options.data else None,
    )


def _get_delivery(options: Namespace) -> Delivery:
    delivery = (packed_delivery if options.packed else FolderDelivery)(
        get_session(), options.delivery
    )
    warn_of_missing_decoder(delivery)
    return delivery


def _get_database(options: Namespace) -> Database:
    spark = get_session()
    return Database(spark, spark.conf.get(URL_SETTING), connections=options.connections)


def _get_feeds(options: Namespace) -> dict[str, Feed]:
    patterns = defaultdict(list)
    for table, pattern in options.files:
        patterns[table].append(pattern)
    return build_delivery_feeds(patterns, options.all_columns)
