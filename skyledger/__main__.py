"""Command line: keep the telemetry tables up to date, or run one job over a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta

from skyledger.plans.catalog import jobs
from skyledger.plans.inputs import TABLES_SETTING
from skyledger.plans.reports import HEATMAP_STATIONS
from skyledger.session import build_session, overridden
from skyledger.streaming.medallion import Medallion


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    with overridden(spark, {TABLES_SETTING: options.tables} if options.tables else {}):
        result = jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_medallion(options: argparse.Namespace) -> Medallion:
    return Medallion(
        build_session(),
        options.landing,
        options.tables,
        options.namespace,
        watermark_delay=timedelta(minutes=options.watermark_minutes),
        max_files_per_batch=options.max_files,
        by_delivery=options.by_delivery,
    )


def _refresh(options: argparse.Namespace) -> None:
    medallion = _build_medallion(options)
    medallion.full_refresh()
    medallion.inventory().show(truncate=False)


def _update_tables(options: argparse.Namespace) -> None:
    print(f"{_build_medallion(options).run_once()} rows were dropped as late")


def _run_streaming(options: argparse.Namespace) -> None:
    pipeline = _build_medallion(options).start(
        timedelta(seconds=options.interval_seconds)
    )
    try:
        while not pipeline.awaitTermination(options.delivery_seconds):
            pipeline.close_delivery()
    finally:
        pipeline.stop()


def _expire_rows(options: argparse.Namespace) -> None:
    for layer, row_count in _build_medallion(options).expire().items():
        print(f"{row_count} rows of {layer} expired")


def _export_dashboard(options: argparse.Namespace) -> None:
    for name, dataset in _build_medallion(options).dashboard(options.stations).items():
        dataset.write.parquet(f"{options.output}/{name}")


def _build_parser() -> argparse.ArgumentParser:
    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--landing", required=True, help="folder in which JSON-lines files land"
    )
    table_options.add_argument(
        "--tables", required=True, help="folder for the tables and their saved progress"
    )
    table_options.add_argument(
        "--namespace", default="telemetry", help="catalog namespace of the tables"
    )
    table_options.add_argument(
        "--watermark-minutes", type=float, default=10, help="how late a reading may be"
    )
    table_options.add_argument(
        "--max-files", type=int, help="most landing files in one batch"
    )
    table_options.add_argument(
        "--by-delivery",
        action="store_true",
        help="refresh the reports per delivery, with a log",
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    refresh = commands.add_parser(
        "refresh",
        parents=[table_options],
        help="rebuild all tables from the landing files",
    )
    refresh.set_defaults(action=_refresh)
    update = commands.add_parser(
        "update", parents=[table_options], help="take in new landing files, then stop"
    )
    update.set_defaults(action=_update_tables)
    watch = commands.add_parser(
        "watch", parents=[table_options], help="take in landing files until interrupted"
    )
    watch.add_argument(
        "--interval-seconds", type=float, default=5, help="how often to look for files"
    )
    watch.add_argument(
        "--delivery-seconds",
        type=float,
        default=900,
        help="how often to close a delivery",
    )
    watch.set_defaults(action=_run_streaming)
    expire = commands.add_parser(
        "expire", parents=[table_options], help="remove the rows past retention"
    )
    expire.set_defaults(action=_expire_rows)
    dashboard = commands.add_parser(
        "dashboard", parents=[table_options], help="export the dashboard's datasets"
    )
    dashboard.add_argument(
        "--output", required=True, help="new folder for one Parquet table per dataset"
    )
    dashboard.add_argument(
        "--stations", nargs="+", default=HEATMAP_STATIONS, help="columns of the heatmap"
    )
    dashboard.set_defaults(action=_export_dashboard)
    commands.add_parser(
        "list", help="show the jobs and what they are for"
    ).set_defaults(action=_list_jobs)
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--tables",
        help="folder in which the job keeps its tables, and resumes next time",
    )
    run.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    run.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.action(options)


if __name__ == "__main__":
    main()
