"""Command-line interface for computing reports, running or watching jobs, and calculating trade P&L."""

import argparse
import inspect
import pkgutil
import types
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql.functions import col

from fundloom.feeds.jobs import build_default_jobs
from fundloom.feeds.trades import write_running_pnl
from fundloom.plans.exchange import Exchange
from fundloom.plans.inbox import FolderInbox
from fundloom.plans.job import Job, run_job
from fundloom.plans.run_log import FAILURE
from fundloom.reports import get_all_reports
from fundloom.session import build_session
from fundloom.sinks.delimited import publish_delimited
from fundloom.sinks.tables import publish_table
from fundloom.streaming.files import watch_input

# Report parameters annotated with these types are exposed as command-line options.
OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
WRITERS = {"parquet": publish_table, "csv": publish_delimited}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    return options.pop("command")(**options)


def _write_report(
    report: Callable, books: str, to: str | None, file_format: str, **parameters: object
) -> int:
    report_df = report(build_session(), books, **parameters)
    if to:
        WRITERS[file_format](report_df, to)
    else:
        report_df.show()
    return 0


def _run_job(
    job: str,
    books: str,
    exchange: str,
    env: str,
    run_time: datetime | None,
    folder: str | None,
) -> int:
    job_definition = _find_job(job, books, exchange)
    inbox = FolderInbox(folder) if folder else None
    results_df = run_job(
        build_session(), job_definition, Exchange(exchange), env, run_time, inbox=inbox
    )
    failures_df = results_df.filter(col("status") == FAILURE)
    if failures_df.isEmpty():
        return 0
    failures_df.select("file_path", "message").show(truncate=False)
    return 1


def _watch_job(job: str, books: str, exchange: str, env: str, every: str | None) -> int:
    watch_input(
        build_session(),
        _find_job(job, books, exchange),
        Exchange(exchange),
        env,
        every=every,
    )
    return 0


def _run_trade_pnl(trades: str, output: str) -> int:
    write_running_pnl(build_session(), trades, output)
    return 0


def _find_job(name: str, books: str, exchange: str) -> Job:
    if ":" in name:
        return pkgutil.resolve_name(name)
    jobs = build_default_jobs(books, Exchange(exchange))
    if name not in jobs:
        raise SystemExit(
            f"There is no job {name!r}; choose from {', '.join(jobs)}, or name one as module:NAME"
        )
    return jobs[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundloom", description="Data feeds and fund analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    reports = commands.add_parser("report", help="compute a report").add_subparsers(
        required=True, metavar="REPORT"
    )
    for name, report in get_all_reports().items():
        _add_report_arguments(
            reports.add_parser(name, help=report.__doc__, description=report.__doc__),
            report,
        )

    run = commands.add_parser(
        "run", help="run a job once; the status is 1 if a file failed"
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="repeat an earlier run's time to resume it",
    )
    run.add_argument(
        "--input",
        dest="folder",
        help="load the files of this folder, not those in the exchange",
    )
    watch = commands.add_parser("watch", help="load a job's files as they arrive")
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, load what has arrived and stop"
    )
    for command, handler in ((run, _run_job), (watch, _watch_job)):
        command.add_argument(
            "job",
            help="the name of a standing job, or a Job in a module as module:NAME",
        )
        command.add_argument(
            "--books",
            default=".",
            help="the folder of the tables that a standing job extracts from",
        )
        command.add_argument(
            "--exchange", required=True, help="the root folder of the exchange"
        )
        command.add_argument("--env", required=True, help="the name of the environment")
        command.set_defaults(command=handler)

    pnl = commands.add_parser(
        "pnl", help="write the running profit and loss of trade files as CSV"
    )
    pnl.add_argument("trades", help="the folder of space-separated trade files")
    pnl.add_argument("output", help="the folder for the result")
    pnl.set_defaults(command=_run_trade_pnl)
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser, report: Callable) -> None:
    parser.add_argument("--books", required=True, help="the folder of the tables")
    parser.add_argument(
        "--to", help="the folder for the result; without it, the first rows are printed"
    )
    parser.add_argument(
        "--format", dest="file_format", choices=WRITERS, default="parquet"
    )
    parser.set_defaults(command=_write_report, report=report)
    for name, parameter in list(inspect.signature(report).parameters.items())[2:]:
        arg_type = parameter.annotation
        arg_type = (
            arg_type.__args__[0] if isinstance(arg_type, types.UnionType) else arg_type
        )
        if arg_type in OPTION_PARSERS:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option,
                type=OPTION_PARSERS[arg_type],
                default=parameter.default,
                help="(%(default)s)",
            )
