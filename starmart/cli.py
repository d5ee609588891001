"""Build the solar market warehouse, keep it current, report from it, or run a single query."""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from starmart.operators.combine import JOIN_TYPES
from starmart.operators.quality import QualityError
from starmart.plans.build import refresh, refresh_from_files
from starmart.plans.comparison import diff_warehouses
from starmart.plans.delivery_profiles import profile_delivery
from starmart.plans.external import fetch_sources, publish
from starmart.plans.reports import write_reports
from starmart.plans.stages import Stages, zipcode_dim
from starmart.plans.systems import CurrentSystemsTable
from starmart.plans.yearly import InstallerTable, InstallMetricsTable
from starmart.queries import all_queries
from starmart.schemas import RAW_INSTALLS, SOURCE_TABLES
from starmart.session import build_session
from starmart.sources.csv_files import BYTE_PRESERVING_ENCODING, UTF_8
from starmart.sources.database import Database
from starmart.sources.large_csv import read_csv_files
from starmart.sources.tables import Sources
from starmart.storage.stage_cache import StageCache
from starmart.storage.warehouse import Warehouse
from starmart.streaming.feeds import file_feed, report_feed
from starmart.streaming.install_files import InstallFileLoader
from starmart.streaming.monthly_reports import MonthlyReportsStream
from starmart.streaming.new_competitors import NewCompetitorsStream
from starmart.streaming.state_capacity import StateCapacityStream
from starmart.streaming.zip_metrics import ZipMetricsStream

log = logging.getLogger(__name__)

_STREAMS = {
    "install_files": (InstallFileLoader, file_feed),
    "installs_by_zip": (ZipMetricsStream, report_feed),
    "monthly_reports": (MonthlyReportsStream, report_feed),
    "new_competitors": (NewCompetitorsStream, report_feed),
    "state_capacity": (StateCapacityStream, report_feed),
}
_INCREMENTAL_TABLES = {
    "install_metrics": InstallMetricsTable,
    "installers": InstallerTable,
}


def _add_source_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("data_dir", help="folder of the raw Parquet sources")


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="location of the warehouse's files")


def _add_output_arguments(parser: ArgumentParser, can_save: bool = True) -> None:
    parser.add_argument("--rows", type=int, default=10, help="how many rows to show")
    if can_save:
        parser.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse.loaded(build_session(args.master), args.warehouse, args.database)


def _get_external_database(args: Namespace) -> Database:
    path = args.jdbc_properties
    return Database(
        args.url, json.loads(path.read_text(encoding="utf-8")) if path else {}
    )


def _parse_source_table(text: str) -> tuple[str, str]:
    source, _, table = text.partition("=")
    if source not in SOURCE_TABLES or not table:
        raise argparse.ArgumentTypeError(
            f"expected one of {list(SOURCE_TABLES)}, '=' and a table"
        )
    return source, table


def _add_build_arguments(parser: ArgumentParser) -> None:
    _add_source_arguments(parser)
    _add_warehouse_arguments(parser)
    parser.add_argument(
        "--files",
        nargs=3,
        metavar=("INSTALLS", "LOOKUP", "SALES"),
        help="read these three sources from folders of delivered files",
    )
    parser.add_argument(
        "--postal-files", help="with --files: CSV files of the postal master"
    )
    parser.add_argument("--url", help="JDBC URL of a database to fetch sources from")
    parser.add_argument(
        "--fetch",
        action="append",
        type=_parse_source_table,
        metavar="SOURCE=TABLE",
        help="with --url: read this source from that table; may be repeated",
    )
    parser.add_argument(
        "--stages", help="folder of saved stages, to resume a stopped build from"
    )
    parser.add_argument(
        "--reuse-stages", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument(
        "--save-stages", action=argparse.BooleanOptionalAction, default=True
    )
    parser.add_argument(
        "--merge", choices=JOIN_TYPES, default="outer", help="the fact's join type"
    )
    parser.add_argument(
        "--strict", action="store_true", help="load nothing if a check fails"
    )


def _build(args: Namespace) -> None:
    """Refresh the four star tables from the sources."""
    if args.postal_files and not args.files:
        args.parser.error("--postal-files needs --files")
    if bool(args.url) != bool(args.fetch):
        args.parser.error("--url and --fetch need each other")
    spark = build_session(args.master)
    fetched = (
        fetch_sources(spark, _get_external_database(args), dict(args.fetch))
        if args.url
        else {}
    )
    sources = Sources(spark, args.data_dir, **fetched)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    cache = args.stages and StageCache(
        spark, args.stages, args.reuse_stages, args.save_stages
    )
    options = {"cache": cache, "how": args.merge, "strict": args.strict}
    if args.files:
        refresh_from_files(
            sources, warehouse, *args.files, args.postal_files, **options
        )
    else:
        refresh(sources, warehouse, **options)


def _add_report_arguments(parser: ArgumentParser) -> None:
    _add_warehouse_arguments(parser)
    parser.add_argument("folder", help="where to save the reports")
    _add_output_arguments(parser, can_save=False)


def _report(args: Namespace) -> None:
    """Save and show the six market reports."""
    for name, report_df in write_reports(_open_warehouse(args), args.folder).items():
        print(name)
        report_df.orderBy(report_df.columns).show(args.rows, truncate=60)


def _add_sql_arguments(parser: ArgumentParser) -> None:
    _add_warehouse_arguments(parser)
    parser.add_argument(
        "statement", help="SQL over solar_metrics, zipcodes, utility and installer"
    )
    parser.add_argument(
        "--parameters", type=json.loads, help="JSON object of values for :markers"
    )
    _add_output_arguments(parser)


def _sql(args: Namespace) -> None:
    """Run SQL on a built warehouse."""
    _write_or_show(_open_warehouse(args).sql(args.statement, args.parameters), args)


def _add_compare_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("old", help="location of the earlier warehouse")
    _add_warehouse_arguments(parser)
    _add_output_arguments(parser)


def _compare(args: Namespace) -> None:
    """List every value that differs between two built warehouses."""
    old_warehouse = Warehouse.loaded(
        build_session(args.master), args.old, args.database
    )
    _write_or_show(diff_warehouses(old_warehouse, _open_warehouse(args)), args)


def _add_profile_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("files", help="a CSV file or a folder of them")
    parser.add_argument("folder", help="new folder to land the records in")
    parser.add_argument(
        "--encoding", choices=[UTF_8, BYTE_PRESERVING_ENCODING], default=UTF_8
    )
    _add_output_arguments(parser)


def _profile(args: Namespace) -> None:
    """Land delivered CSV files with all their columns, and describe each column."""
    files = read_csv_files(build_session(args.master), args.files)
    _write_or_show(profile_delivery(files, args.folder, args.encoding), args)


def _add_publish_arguments(parser: ArgumentParser) -> None:
    _add_warehouse_arguments(parser)
    parser.add_argument("url", help="JDBC URL of the receiving database")
    parser.add_argument(
        "--append", action="store_true", help="keep the rows that are there"
    )


def _publish(args: Namespace) -> None:
    """Copy the star tables into an external database, replacing its tables of those names."""
    publish(_open_warehouse(args), _get_external_database(args), args.append)


def _add_update_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=["systems", *_INCREMENTAL_TABLES])
    _add_source_arguments(parser)
    parser.add_argument(
        "delivery", help="Parquet file or folder of the new install reports"
    )
    parser.add_argument(
        "name", help="name of the delivery, by which a repeat is recognised"
    )
    parser.add_argument("folder", help="where the table is stored")
    _add_output_arguments(parser)


def _update(args: Namespace) -> None:
    """Merge a delivery of install reports into a stored table."""
    spark = build_session(args.master)
    reports_df = spark.read.schema(RAW_INSTALLS).parquet(args.delivery)
    if args.table == "systems":
        systems = CurrentSystemsTable(spark, args.folder)
        systems.merge(reports_df)
        table = systems.table
    else:
        table = _INCREMENTAL_TABLES[args.table](spark, args.folder)
        stages = Stages(Sources(spark, args.data_dir, raw_installs=reports_df))
        table.fold(stages.installs, args.name)
    _write_or_show(table.read(), args)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=_STREAMS)
    _add_source_arguments(parser)
    parser.add_argument(
        "inbox", help="folder into which Parquet reports, or CSV files, arrive"
    )
    parser.add_argument(
        "folder", help="the job's checkpoint and tables; reuse it to resume"
    )
    parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    _add_output_arguments(parser)


def _stream(args: Namespace) -> None:
    """Run a streaming job on what has arrived since it last ran."""
    spark, (job_cls, read_stream) = build_session(args.master), _STREAMS[args.job]
    job = job_cls(zipcode_dim(spark, args.data_dir), args.folder)
    stream_df = read_stream(spark, args.inbox)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        _write_or_show(job.catch_up(stream_df), args)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "query", choices=sorted(all_queries()), metavar="query", help="see 'list'"
    )
    _add_source_arguments(parser)
    _add_output_arguments(parser)


def _run(args: Namespace) -> None:
    """Run one ready-made query on the sources."""
    _write_or_show(
        all_queries()[args.query](build_session(args.master), args.data_dir), args
    )


def _list(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


_COMMANDS = {
    "build": (_build, _add_build_arguments),
    "report": (_report, _add_report_arguments),
    "sql": (_sql, _add_sql_arguments),
    "compare": (_compare, _add_compare_arguments),
    "profile": (_profile, _add_profile_arguments),
    "publish": (_publish, _add_publish_arguments),
    "update": (_update, _add_update_arguments),
    "stream": (_stream, _add_stream_arguments),
    "run": (_run, _add_run_arguments),
    "list": (_list, None),
}


def _create_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--database", default="starmart", help="catalog database of the tables"
    )
    parser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password etc."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, add_arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, parser=subparser)
        if add_arguments:
            add_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 for a failed check or a missing warehouse."""
    args = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        args.action(args)
    except (QualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
