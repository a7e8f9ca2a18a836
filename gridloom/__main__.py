"""Command-line interface. Run ``python -m gridloom --help`` to list the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from gridloom.jobs import discover_jobs
from gridloom.models.store import IncompleteModelError
from gridloom.plans.forecasts import forecast_on_weather
from gridloom.plans.reports import reports_from_csv
from gridloom.schema import MissingColumnsError
from gridloom.session import build_session
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.sources.catalog import DAYS, PLANNING
from gridloom.sources.csv_import import import_daily_csv, read_daily_csv
from gridloom.sources.editions import DailyTable
from gridloom.sources.outputs import Table
from gridloom.sources.workspace import open_workspace


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _load_settings_file(path: str) -> Settings:
    try:
        return DEFAULT_SETTINGS.changed(**json.loads(Path(path).read_bytes()))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _job_accepts_parameter(job_name: str, parameter: str) -> bool:
    return parameter in inspect.signature(discover_jobs()[job_name]).parameters


def _run_job(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    options = {"settings": args.settings} if args.settings else {}
    if _job_accepts_parameter(args.job, "out_dir"):
        result_df = job(spark, args.data_dir, args.out_dir, **options)
    else:
        workspace = open_workspace(spark, args.data_dir, args.out_dir, **options)
        report_table = Table(f"reports/{args.job}", made_from=(DAYS, PLANNING))
        result_df = workspace.publish(
            report_table, job(spark, workspace.inputs, **options)
        )
    result_df.show(args.show, truncate=40)


def _run_csv_reports(args: argparse.Namespace) -> None:
    settings = args.settings or DEFAULT_SETTINGS
    reports_from_csv(build_session(), args.csv, args.out_dir, settings).show(
        args.show, truncate=40
    )


def _run_forecast(args: argparse.Namespace) -> None:
    workspace = open_workspace(build_session(), args.data_dir, args.out_dir)
    future_df = read_daily_csv(workspace.spark, args.csv)
    forecast_on_weather(workspace, future_df, actuals=future_df).show(
        args.show, truncate=40
    )


def _reset_daily_table(args: argparse.Namespace) -> None:
    DailyTable(build_session(), None, args.out_dir).reset()


def _import_csv(args: argparse.Namespace) -> None:
    import_daily_csv(
        build_session(), args.csv, args.data_dir, args.series_id, args.area_id
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Electricity analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.set_defaults(command=_run_job)

    from_csv_parser = subparsers.add_parser(
        "from-csv", help="publish reports straight from daily CSV files"
    )
    from_csv_parser.add_argument(
        "csv", help="one grid's CSV file, or a folder with one for each grid"
    )
    from_csv_parser.set_defaults(command=_run_csv_reports)

    forecast_parser = subparsers.add_parser(
        "forecast", help="forecast demand under your own weather"
    )
    forecast_parser.add_argument(
        "csv", help="daily weather for the days ahead, and any known demand"
    )
    forecast_parser.add_argument("data_dir", help="the folder of input tables")
    forecast_parser.set_defaults(command=_run_forecast)

    for subparser in (run_parser, from_csv_parser, forecast_parser):
        subparser.add_argument("out_dir", help="the folder to publish in")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    for subparser in (run_parser, from_csv_parser):
        subparser.add_argument(
            "--settings",
            type=_load_settings_file,
            help="JSON of site, sources, objective and training",
        )

    reset_parser = subparsers.add_parser(
        "reset", help="make a folder's jobs read the input table again"
    )
    reset_parser.add_argument(
        "out_dir", help="a folder with refreshed or imported days"
    )
    reset_parser.set_defaults(command=_reset_daily_table)

    import_parser = subparsers.add_parser(
        "import-csv", help="store a CSV table as the daily input table"
    )
    import_parser.add_argument("csv", help="a CSV file, or a folder of them")
    import_parser.add_argument("data_dir", help="the folder of input tables")
    import_parser.add_argument(
        "--series-id", type=int, default=1, help="for a table without that column"
    )
    import_parser.add_argument(
        "--area-id", type=int, default=1, help="for a table without that column"
    )
    import_parser.set_defaults(command=_import_csv)

    args = parser.parse_args(argv)
    if (
        args.command is _run_job
        and args.settings
        and not _job_accepts_parameter(args.job, "settings")
    ):
        parser.error(f"{args.job} takes no settings")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    try:
        args.command(args)
    except (MissingColumnsError, IncompleteModelError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


if __name__ == "__main__":
    main()
