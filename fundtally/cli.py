"""Command-line interface: run the month-end close, run any other job, or list the available jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundtally.jobs import discover_jobs
from fundtally.operators.sets import union_by_name
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import SnapshotNotFoundError
from fundtally.plans.close.monthly import CannotClose, close_month
from fundtally.plans.close.other_sources import AccountingDatabase, publish_report
from fundtally.session import build_session
from fundtally.sources.cell_sets import to_plan_facts, read_cell_set
from fundtally.sources.jdbc import Connection, QueryFailed
from fundtally.sources.rule_files import read_rules_csv
from fundtally.sources.sinks import write_dataset
from fundtally.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder that holds the source tables"
    )
    common.add_argument("--entity", type=int, default=DEFAULT_PERIOD.entity)
    common.add_argument("--year", type=int, default=DEFAULT_PERIOD.year)
    common.add_argument("--month", type=int, default=DEFAULT_PERIOD.month)

    parser = argparse.ArgumentParser(
        prog="fundtally",
        description="Budget analytics and revenue appropriation.",
        epilog="@FILE reads further arguments from a file, one to a line, which keeps passwords off the command line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe every job")

    close = commands.add_parser(
        "close",
        parents=[common],
        help="write a month's report, its CSV and its side extracts",
    )
    close.add_argument("--out", help="folder to write to")
    close.add_argument(
        "--rules",
        help="CSV file of projects and rule labels, in place of the project_rules table",
    )
    close.add_argument(
        "--single-anchor",
        action="store_true",
        help="give every project exactly one anchor row",
    )
    close.add_argument(
        "--cell-sets",
        nargs="+",
        help="CSV files exported from the cube, in place of budget_facts",
    )
    close.add_argument(
        "--source",
        type=Connection,
        help="JDBC URL to read the cost centre master and the ledger from",
    )
    close.add_argument("--master-table", default=AccountingDatabase.master_table)
    close.add_argument("--ledger-table", default=AccountingDatabase.ledger_table)
    close.add_argument(
        "--target", type=Connection, help="JDBC URL to publish the report to"
    )
    close.add_argument("--report-table", default="appropriation_report")

    run = commands.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--snapshot",
        help="plan version, for jobs that use a single one; by default the month's last",
    )
    run.add_argument(
        "--previous-snapshot",
        help="plan version to compare with; by default the last before the month",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams: the most files in one micro-batch",
    )
    run.add_argument(
        "--interval",
        help="for streams: keep running, with a batch at this interval, such as '5 minutes'",
    )
    run.add_argument(
        "--repair",
        action="store_true",
        help="for the expense refresh: total the whole year afresh",
    )
    run.add_argument(
        "--out", help="folder to write to; without it, the first rows are printed"
    )
    return parser


def _run_month_close(spark: SparkSession, options: argparse.Namespace) -> None:
    period = Period(options.entity, options.year, options.month)
    tables = {}
    if options.rules:
        tables["project_rules"] = read_rules_csv(spark, options.rules)
    if options.cell_sets:
        cell_sets = union_by_name(
            read_cell_set(spark, path) for path in options.cell_sets
        )
        tables["budget_facts"] = to_plan_facts(cell_sets, period.entity, period.year)
    if options.source:
        database = AccountingDatabase(
            options.source, options.master_table, options.ledger_table
        )
        tables |= database.tables(spark, period.year)
    # Cell sets have no monthly planned expense, so there are no plan ratios to extract.
    output_flags = {
        "csv": bool(options.out),
        "watched_plans": bool(options.out) and not options.cell_sets,
    }
    report = close_month(
        spark,
        options.data,
        period,
        options.out,
        single_anchor=options.single_anchor,
        tables=tables,
        **output_flags,
    )
    if options.target and report is not None:
        publish_report(report, options.target, options.report_table)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    all_kwargs = {
        "period": Period(
            options.entity,
            options.year,
            options.month,
            options.snapshot,
            options.previous_snapshot,
        ),
        "out_dir": options.out,
        "pace": TriggerConfig(options.files_per_batch, options.interval),
        "repair": options.repair,
        "must_close": True,
    }
    job_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(spark, options.data, **job_kwargs)
    if not isinstance(result, DataFrame):
        return
    if options.out is None:
        result.show(truncate=False)
    elif "out_dir" not in job_kwargs:
        write_dataset(result, f"{options.out}/{options.job}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return 0
    if options.command == "close" and not (options.out or options.target):
        parser.error("close needs --out, --target or both")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        (_run_month_close if options.command == "close" else _run_job)(
            build_session(), options
        )
    except (CannotClose, SnapshotNotFoundError, QueryFailed) as exc:
        log.error("Stopped. %s", exc)
        return 1
    return 0
