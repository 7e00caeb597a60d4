"""Command-line interface. Run `python -m fornada --help` for usage."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fornada.functions.periods import GRAINS
from fornada.mart.build import MART_TABLES, MartBuild, load_mart
from fornada.mart.exports import load_exports
from fornada.mart.gate import validate_and_publish
from fornada.mart.incremental import INCREMENTAL_TABLES, load_increment
from fornada.mart.replay import replay_quarantine
from fornada.model import REJECTED_LINES, DateRange
from fornada.olap import navigation, pivot, reports
from fornada.olap.cube import LEVEL_NAMES, Cube, validate_levels
from fornada.olap.publishing import dashboard_overview, refresh_dashboard
from fornada.plans.star import PublishedStar
from fornada.registry import all_jobs
from fornada.session import start_session
from fornada.sources.catalog import Sources
from fornada.sources.files import HeaderCsv, JsonLines, TextLines
from fornada.storage.scratch import stage
from fornada.storage.warehouse import Warehouse

_REPORTS = {
    "stores": lambda cube, args: reports.by_store(cube),
    "document-types": lambda cube, args: reports.by_document_type(cube),
    "products": lambda cube, args: reports.top_n_products(cube, args.top),
    "customers": lambda cube, args: reports.top_n_customers(cube, args.top),
    "periods": lambda cube, args: reports.by_period(cube, args.grain),
    "headlines": lambda cube, args: navigation.summarize_periods(cube),
    "materials": lambda cube, args: navigation.roll_up_to_material(cube).orderBy(
        "sort_no"
    ),
    "locations": lambda cube, args: navigation.roll_up_to_location(cube),
    "rollup": lambda cube, args: navigation.roll_up_time(cube, [args.grain]).orderBy(
        "sort_no"
    ),
    "members": lambda cube, args: _list_members(cube, args.levels),
    "pivot": lambda cube, args: _build_pivot(cube, *args.axes),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print or save its result. Return 1 if a strict load fails validation."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = args.run(SparkSession.getActiveSession() or start_session(), args)
    except (ValueError, LookupError) as exc:
        parser.error(str(exc))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return int(
        args.run is _run_load and args.strict and not result.first()["published"]
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = Sources.in_folder(spark, args.data).reading_dates(args.date_format)
    if args.documents_json:
        sources = sources.using(
            order_documents=JsonLines(args.documents_json, args.unnumbered)
        )
    if args.till_csv:
        sources = sources.using(till_rows=HeaderCsv(args.till_csv, args.multi_line))
    warehouse = Warehouse(spark, args.mart)
    if args.strict:
        return validate_and_publish(MartBuild(sources, warehouse, args.load_time))
    if args.incremental:
        return load_increment(sources, warehouse, args.load_time).row_counts(
            INCREMENTAL_TABLES
        )
    return load_mart(sources, args.mart, args.load_time).row_counts(MART_TABLES)


def _run_load_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = Sources.in_folder(spark, args.data).reading_dates(args.date_format)
    if args.csv:
        sources = sources.using(till_export_lines=TextLines(args.csv))
    mart = load_exports(sources, args.mart, args.load_time)
    return mart.row_counts([*INCREMENTAL_TABLES, REJECTED_LINES])


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    mart = replay_quarantine(spark, args.mart, args.date_format)
    return mart.row_counts([*INCREMENTAL_TABLES, REJECTED_LINES])


def _list_members(cube: Cube, levels: Sequence[str]) -> DataFrame:
    return navigation.list_members(cube.star, levels).orderBy("level_name", "sort_no")


def _build_pivot(cube: Cube, row_level: str, col_level: str) -> DataFrame:
    lines = pivot.build_sheet_lines(
        pivot.strips(stage(pivot.cells(cube, (row_level, col_level))))
    )
    return lines.orderBy("across", "down", "line_no")


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    validate_levels(*(level for level, _ in args.only))
    star = PublishedStar(Warehouse(spark, args.mart).current())
    cube = Cube(star, DateRange(args.start, args.end))
    for level, member in args.only:
        cube = cube.keep(level, member)
    return _REPORTS[args.kind](cube, args)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    date_range = DateRange(args.start, args.end)
    return dashboard_overview(refresh_dashboard(spark, args.mart, date_range, args.top))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = all_jobs()[args.name]
    if not args.out:
        return job(spark, args.data)
    if "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} publishes no tables; use --save to keep its rows"
        )
    return job(spark, args.data, out_dir=args.out)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--show", type=int, default=100, help="rows to print")
    output.add_argument(
        "--save", help="new folder for all rows as Parquet, instead of printing"
    )
    data = argparse.ArgumentParser(add_help=False, parents=[output])
    data.add_argument("--data", required=True, help="folder of <table>.parquet")
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--mart", required=True, help="folder to publish in")
    target.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="a format to accept besides yyyy-MM-dd, like 'dd/MM/yyyy[ HH:mm]'; may be repeated",
    )
    view = argparse.ArgumentParser(add_help=False, parents=[output])
    view.add_argument("--mart", required=True, help="folder of a loaded mart")
    view.add_argument("--start", type=date.fromisoformat, help="first day")
    view.add_argument("--end", type=date.fromisoformat, help="last day")
    view.add_argument(
        "--top", type=int, default=reports.DEFAULT_TOP_N, help="length of top lists"
    )

    parser = argparse.ArgumentParser(
        prog="fornada", description="Sales data mart and OLAP."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    load = commands.add_parser("load", parents=[data, target], help="load the mart")
    load.add_argument("--load-time", required=True, type=datetime.fromisoformat)
    load.add_argument("--documents-json", help="read order documents from JSON Lines")
    load.add_argument(
        "--unnumbered", action="store_true", help="the JSON has no doc_seq"
    )
    load.add_argument("--till-csv", help="read till rows from CSV with a header")
    load.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line breaks"
    )
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--strict", action="store_true", help="publish only if nothing is wrong"
    )
    mode.add_argument("--incremental", action="store_true", help="only add what is new")
    load.set_defaults(run=_run_load)

    exports = commands.add_parser(
        "load-exports", parents=[data, target], help="add till exports"
    )
    exports.add_argument("--load-time", required=True, type=datetime.fromisoformat)
    exports.add_argument(
        "--csv", help="read the exports from CSV files, each with its header"
    )
    exports.set_defaults(run=_run_load_exports)

    replay = commands.add_parser(
        "replay", parents=[output, target], help="retry the quarantine"
    )
    replay.set_defaults(run=_run_replay)

    report = commands.add_parser("report", parents=[view], help="query a loaded mart")
    report.add_argument("kind", choices=_REPORTS)
    report.add_argument("--grain", choices=GRAINS, default="month")
    report.add_argument(
        "--axes", nargs=2, choices=LEVEL_NAMES, default=["store", "year"]
    )
    report.add_argument(
        "--levels", nargs="+", choices=LEVEL_NAMES, default=navigation.SLICE_LEVELS
    )
    report.add_argument(
        "--only", nargs=2, action="append", default=[], metavar=("LEVEL", "MEMBER")
    )
    report.set_defaults(run=_run_report)

    dashboard = commands.add_parser(
        "dashboard", parents=[view], help="store the five reports"
    )
    dashboard.set_defaults(run=_run_dashboard)

    commands.add_parser("jobs", help="list the ready-made jobs")
    job = commands.add_parser("run", parents=[data], help="run a ready-made job")
    job.add_argument("name", choices=all_jobs(), metavar="JOB")
    job.add_argument("--out", help="folder for the tables that the job publishes")
    job.set_defaults(run=_run_job)
    return parser
