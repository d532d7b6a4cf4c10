"""Load, build, test and maintain a warehouse of ambulance dispatch records."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date, datetime

from sirenlake import commands
from sirenlake.jobs import get_all_jobs
from sirenlake.operators.checks import DataTestError
from sirenlake.plans.ingest import EXTRACT_WINDOW, RAW_TABLE, PartialPullError
from sirenlake.plans.staging import STAGED_TABLE
from sirenlake.reporting import REPORTS
from sirenlake.sources.pulls import MAX_ATTEMPTS
from sirenlake.sources.service import PagedService
from sirenlake.storage.warehouse import MissingTableError

log = logging.getLogger("sirenlake")


def month(text: str) -> date:
    """Parse a month such as ``2025-11`` and return its first day."""
    return datetime.strptime(text, "%Y-%m").date()


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    parser.add_argument(
        "--database", help="also register them in this database of the catalog"
    )


def _add_raw_table_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--raw-table", default=RAW_TABLE, help="default: %(default)s")


def _add_incidents_arg(parser: ArgumentParser) -> None:
    help_text = "such as merged_incidents or live_incidents; default: %(default)s"
    parser.add_argument(
        "--incidents", default=STAGED_TABLE, metavar="TABLE", help=help_text
    )


def _add_window_args(parser: ArgumentParser) -> None:
    for option, default in (
        ("--start", EXTRACT_WINDOW.start),
        ("--end", EXTRACT_WINDOW.end),
    ):
        help_text = "opening time, included; default: %(default)s"
        parser.add_argument(
            option, type=datetime.fromisoformat, default=default, help=help_text
        )


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help=f"the live service; token in ${commands.TOKEN_ENV_VAR}"
    )
    source_group.add_argument(
        "--responses", help="Parquet file or folder of recorded responses"
    )
    parser.add_argument(
        "--attempts", type=int, default=MAX_ATTEMPTS, help="tries per page"
    )
    parser.add_argument(
        "--pull-id", type=int, default=1, help="with --url; default: %(default)s"
    )
    for name in commands.SERVICE_OPTIONS:
        option = f"--{name.replace('_', '-')}"
        default = getattr(PagedService, name)
        help_text = "with --url; default: %(default)s"
        parser.add_argument(option, type=type(default), default=default, help=help_text)
    _add_window_args(parser)


def _add_ingest_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="refuse to load a partial pull"
    )
    parser.add_argument(
        "--infer-schema", action="store_true", help="keep undeclared keys too"
    )


def _add_code_list_args(parser: ArgumentParser) -> None:
    for option in ("--call-types", "--dispositions"):
        parser.add_argument(
            option, required=True, help="CSV file of codes and descriptions"
        )


def _add_resume_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--resume", action="store_true", help="keep tables with unchanged inputs"
    )


def _add_views_arg(parser: ArgumentParser) -> None:
    help_text = "publish lasting views that follow the raw table, instead of tables"
    parser.add_argument("--views", action="store_true", help=help_text)


def _add_run_ids_arg(parser: ArgumentParser) -> None:
    parser.add_argument("run_ids", nargs="+", metavar="RUN_ID")


def _add_load_arg(parser: ArgumentParser) -> None:
    parser.add_argument("load", help="Parquet file or folder of raw records")


def _add_folder_arg(parser: ArgumentParser) -> None:
    parser.add_argument("folder")


def _add_months_arg(parser: ArgumentParser) -> None:
    parser.add_argument("months", nargs="+", type=month, help="such as 2025-11")


def _add_report_args(parser: ArgumentParser) -> None:
    choices = ("all", *REPORTS)
    parser.add_argument(
        "names", nargs="+", choices=choices, metavar="REPORT", help="%(choices)s"
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.STREAMS)
    parser.add_argument(
        "--interval", help='such as "1 minute"; by default, catch up and stop'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed at the first start")
    _add_folder_arg(parser)


def _add_rows_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="rows to show")


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument("query")


def _add_job_args(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=get_all_jobs(), metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="new folder to write the whole result to")
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )


# Maps each command to its handler, followed by the functions that register its arguments.
COMMANDS = {
    "ingest": (
        commands.run_ingest,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_source_args,
        _add_ingest_args,
    ),
    "resume": (commands.run_resume, _add_warehouse_args, _add_source_args),
    "append": (
        commands.run_append,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_load_arg,
    ),
    "load-json": (commands.run_load_json, _add_warehouse_args, _add_folder_arg),
    "export": (
        commands.run_export,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_window_args,
        _add_folder_arg,
    ),
    "build": (
        commands.run_build,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_code_list_args,
        _add_resume_arg,
        _add_views_arg,
    ),
    "refresh": (
        commands.run_refresh,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_source_args,
        _add_ingest_args,
        _add_code_list_args,
    ),
    "validate": (commands.run_validate, _add_warehouse_args, _add_incidents_arg),
    "publish-valid": (
        commands.run_publish_valid,
        _add_warehouse_args,
        _add_incidents_arg,
    ),
    "report": (
        commands.run_report,
        _add_warehouse_args,
        _add_incidents_arg,
        _add_report_args,
    ),
    "star": (commands.run_star, _add_warehouse_args, _add_incidents_arg),
    "merge": (
        commands.run_merge,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_load_arg,
    ),
    "retract": (
        commands.run_retract,
        _add_warehouse_args,
        _add_raw_table_arg,
        _add_run_ids_arg,
    ),
    "replace-months": (
        commands.run_replace_months,
        _add_warehouse_args,
        _add_incidents_arg,
        _add_load_arg,
        _add_months_arg,
    ),
    "reseed": (commands.run_reseed, _add_warehouse_args, _add_code_list_args),
    "compact": (commands.run_compact, _add_warehouse_args, _add_raw_table_arg),
    "rejects": (commands.run_rejects, _add_warehouse_args, _add_raw_table_arg),
    "history": (commands.run_history, _add_warehouse_args, _add_raw_table_arg),
    "stream": (commands.run_stream, _add_warehouse_args, _add_stream_args),
    "sql": (commands.run_sql, _add_warehouse_args, _add_query_args, _add_rows_arg),
    "unused": (commands.list_unused, _add_warehouse_args),
    "run": (commands.run_job, _add_job_args, _add_rows_arg),
    "jobs": (commands.list_jobs,),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sirenlake", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    parser.set_defaults(resume=False, views=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *argument_groups) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.action(args) or 0
    except (DataTestError, MissingTableError, PartialPullError) as error:
        log.error("%s", error)
        return 1
