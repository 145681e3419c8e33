"""Streaming aggregations over ledger postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64

from fundtally.functions.money import TOTAL_TYPE, total
from fundtally.operators import ledger, projects
from fundtally.operators.rules import STANDARD_RULES
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize, resolve_output_path
from fundtally.session import run_concurrently
from fundtally.sources.batch_log import BatchLog
from fundtally.sources.sinks import write_if_absent
from fundtally.sources.tables import stream_table
from fundtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_SPEND_COLUMNS = ("spent_month", "spent_ytd")


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("posted_on", "cost_center")
    return grouped.agg(total("amount").alias("amount"), F.sum("n_rows").alias("n_rows"))


def stream_daily_expense(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate the year's expenses by day and cost centre.

    Each micro-batch appends only its own partial sums, no matter how late its postings arrive.
    """
    output_path = resolve_output_path(
        spark, out_dir, f"live_daily_expense/{period.year}"
    )
    stream = stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
    postings = ledger.get_expense_postings(stream, period.year).select(
        col("posted_at").cast("date").alias("posted_on"),
        "cost_center",
        "amount",
        lit(1).alias("n_rows"),
    )
    totals_log = BatchLog(
        f"{output_path}/totals",
        _aggregate_daily_totals(postings),
        fold=_aggregate_daily_totals,
    )
    run_stream(
        postings,
        lambda batch_df, batch_id: totals_log.append(
            _aggregate_daily_totals(batch_df), batch_id
        ),
        output_path,
        pace,
    )
    return totals_log.read()


def _add_project_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("project_key", xxhash64("project"))


def _build_revision(project_totals: DataFrame, revision: int) -> DataFrame:
    amounts = STANDARD_RULES.apply(project_totals).select(*projects.PROJECT_COLUMNS)
    return _add_project_key(amounts).withColumn(
        "revision", lit(revision).cast("bigint")
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return (
        revisions.groupBy("project")
        .agg(max_by(struct("*"), "revision").alias("latest"))
        .select("latest.*")
    )


def _add_spend(stored: DataFrame, spend: DataFrame) -> DataFrame:
    joined = stored.join(
        spend.select(
            "project", *(col(name).alias(f"new_{name}") for name in _SPEND_COLUMNS)
        ),
        "project",
    )
    return joined.withColumns(
        {name: col(name) + col(f"new_{name}") for name in _SPEND_COLUMNS}
    )


def stream_project_appropriation(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each project's appropriated revenue during the period close.

    Each micro-batch appends a new revision for the projects it has postings for. The plan, cost centres and rules are
    snapshotted on the first run and are not refreshed afterwards.
    """
    context = JobContext(spark, data_dir, period)
    output_path = context.period_path(out_dir, "live_appropriation")
    plans = projects.with_single_rule(
        projects.aggregate_project_plans(context.month_plan), context.rules
    )
    initial_revision = _build_revision(
        plans.withColumns(dict.fromkeys(_SPEND_COLUMNS, lit(0).cast(TOTAL_TYPE))),
        revision=0,
    )
    revision_log = BatchLog(
        f"{output_path}/projects",
        initial_revision,
        ["project_key"],
        _get_latest_revisions,
    )
    cost_centers, _ = run_concurrently(
        spark,
        lambda: write_if_absent(
            projects.get_budgeted_cost_centers(context.month_plan, context.master),
            f"{output_path}/centers",
        ),
        lambda: revision_log.next_batch_id()
        or revision_log.append(initial_revision, 0),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        center_spend = ledger.spend_by_cost_center(batch_df, period.year, period.month)
        revision = batch_id + 1
        spend = materialize(
            _add_project_key(projects.spend_by_owner(cost_centers, center_spend))
        )
        revision_log.append(
            _build_revision(
                _add_spend(revision_log.recall(spend, revision), spend), revision
            ),
            revision,
        )

    postings = stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch)
    run_stream(
        postings.select("posted_at", "account_code", "kind", "amount"),
        process_batch,
        output_path,
        pace,
    )
    return revision_log.read().select(*projects.PROJECT_COLUMNS)
