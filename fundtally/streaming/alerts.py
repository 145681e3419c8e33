"""Streaming alerts for actions whose spending reaches a budget threshold."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    struct,
    timestamp_diff,
    trunc,
    when,
    xxhash64,
)

from fundtally.functions.dates import timestamp_ntz_literal
from fundtally.functions.money import or_zero, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import get_cost_centers_by_owner
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import get_expense_postings
from fundtally.operators.ordered import OrderedGroups
from fundtally.operators.projects import ACTION_KEY, aggregate_action_budgets
from fundtally.operators.sets import create_empty_df
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize
from fundtally.session import run_concurrently
from fundtally.sources.batch_log import BatchLog
from fundtally.sources.sinks import write_if_absent
from fundtally.sources.tables import stream_table
from fundtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

THRESHOLDS = (80, 100)

_ALERT_SCHEMA = """
    project string, action_name string, threshold_percent int, budget decimal(38,2), entry_id bigint,
    loaded_at timestamp_ntz, running_spent decimal(38,2), action_key bigint, sign bigint"""
_SPENT_SCHEMA = (
    "action_key bigint, project string, action_name string, spent decimal(38,2)"
)
_ALERT_KEY = [*ACTION_KEY, "threshold_percent"]
_ACTION_MONTH_KEY = [*ACTION_KEY, "load_month"]


def _reaches_threshold(spent: Column) -> Column:
    return spent * 100 >= col("budget") * col("threshold_percent")


def _encode_load_time(loaded_at: Column) -> Column:
    """Convert to epoch microseconds, since Parquet page skipping works on integers but not on ``timestamp_ntz``."""
    return timestamp_diff(
        "microsecond", timestamp_ntz_literal(datetime(1970, 1, 1)), loaded_at
    )


def _add_action_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("action_key", xxhash64(*ACTION_KEY))


def _aggregate_monthly_movements(entries: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum amounts per action and load month: ``spent`` (net), ``rise`` (no reversals) and ``added`` (new entries)."""
    amount, is_new = col("amount"), col("is_new")
    metrics = {
        "spent": amount,
        "rise": greatest(amount, lit(0)),
        "added": when(is_new, amount).otherwise(0),
    }
    by_center = entries.groupBy("cost_center", "load_month").agg(
        *(total(metrics[name]).alias(name) for name in metrics)
    )
    by_action = lookup(centers, by_center, ["cost_center"], "inner").groupBy(
        *_ACTION_MONTH_KEY, "budget"
    )
    return _add_action_key(
        by_action.agg(*(total(name).alias(name) for name in metrics))
    )


def _find_candidate_months(
    movements: DataFrame,
    opening_totals: DataFrame,
    existing_alerts: DataFrame,
    thresholds: Sequence[int],
) -> DataFrame:
    """For each alert not yet raised, find the months where spending starts below the threshold and could reach it."""
    earlier_months = (
        Window.partitionBy(*ACTION_KEY)
        .orderBy("load_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spent_before = col("spent_before")
    return (
        movements.join(
            opening_totals.withColumnRenamed("spent", "carried"),
            list(ACTION_KEY),
            "left",
        )
        .withColumn(
            "spent_before",
            or_zero("carried") + or_zero(F.sum("spent").over(earlier_months)),
        )
        .withColumn("threshold_percent", explode(lit(list(thresholds))))
        .filter(
            ~_reaches_threshold(spent_before)
            & _reaches_threshold(spent_before + col("rise"))
        )
        .join(existing_alerts, _ALERT_KEY, "anti")
        .select(*_ACTION_MONTH_KEY, "threshold_percent", "budget", "spent_before")
    )


def _find_first_crossings(
    entries: DataFrame, centers: DataFrame, months: DataFrame
) -> DataFrame:
    """Find the first posting in the candidate months at which an action's running total reaches each threshold."""
    center_months = lookup(
        centers.drop("budget"),
        months.select(*_ACTION_MONTH_KEY).distinct(),
        ACTION_KEY,
        "inner",
    )
    postings = lookup(
        entries, center_months, ["cost_center", "load_month"], "inner"
    ).drop("cost_center")
    return (
        OrderedGroups.by_ranges(postings, _ACTION_MONTH_KEY, ["loaded_at", "entry_id"])
        .with_running_totals(in_month="amount")
        .transform(lookup, months, _ACTION_MONTH_KEY, "inner")
        .withColumn("running_spent", col("spent_before") + col("in_month"))
        .filter(_reaches_threshold(col("running_spent")))
        .groupBy(*_ALERT_KEY, "budget")
        .agg(F.min(struct("loaded_at", "entry_id", "running_spent")).alias("first"))
        .select(*_ALERT_KEY, "budget", "first.*")
    )


def _aggregate_action_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("action_key", *ACTION_KEY).agg(total("spent").alias("spent"))


def _get_active_alerts(alerts: DataFrame) -> DataFrame:
    """Net alerts (``sign`` 1) against their retractions (the same row with -1), dropping those that cancel out."""
    return (
        alerts.groupBy(alerts.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Raise an alert when an action's spending first reaches each threshold percentage of its budget.

    Postings are ordered by ``loaded_at`` and ``entry_id``, regardless of the batch they arrive in. An out-of-order
    posting causes all later postings to be reprocessed, and any alert that changes is retracted and raised again. A
    reversal never retracts or duplicates an earlier alert. Budgets and cost centres are snapshotted on the first run
    and are not refreshed.
    """
    context = JobContext(spark, data_dir, period)
    job_dir = context.period_path(out_dir, "budget_alerts")
    budgets = aggregate_action_budgets(context.snapshot_plan).filter(col("budget") > 0)
    centers = lookup(
        get_cost_centers_by_owner(context.master, *ACTION_KEY),
        budgets,
        ACTION_KEY,
        "inner",
    )
    stored_centers = write_if_absent(centers, f"{job_dir}/centers")
    stream = get_expense_postings(
        stream_table(spark, data_dir, "ledger_entries", pace.files_per_batch),
        period.year,
    )
    stream = filter_not_null(stream, "amount").select(
        "entry_id", "loaded_at", "cost_center", "amount"
    )
    stream = stream.withColumn("load_time", _encode_load_time(col("loaded_at")))
    entry_log = BatchLog(
        f"{job_dir}/counted_entries", stream, ["load_time", "entry_id"]
    )
    alert_log = BatchLog(
        f"{job_dir}/alerts",
        create_empty_df(spark, _ALERT_SCHEMA),
        ["action_key"],
        _get_active_alerts,
    )
    spend_log = BatchLog(
        f"{job_dir}/spent",
        create_empty_df(spark, _SPENT_SCHEMA),
        ["action_key"],
        _aggregate_action_totals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = entry_log.append_new(batch_df, batch_id)
        # Entries loaded before the batch's earliest new entry need no reprocessing. For in-order data, that is all of them.
        cutoff = lit(new_entries.agg(F.min("load_time")).first()[0])
        replayed_entries = entry_log.read(before=batch_id).filter(
            col("load_time") >= cutoff
        )
        entries = new_entries.withColumn("is_new", lit(True)).union(
            replayed_entries.withColumn("is_new", lit(False))
        )
        entries = entries.withColumn("load_month", trunc("loaded_at", "month"))
        movements = materialize(_aggregate_monthly_movements(entries, stored_centers))

        rollback_deltas = movements.select(
            "action_key", *ACTION_KEY, (col("added") - col("spent")).alias("spent")
        )
        opening_totals = _aggregate_action_totals(
            spend_log.recall(movements, batch_id).unionByName(rollback_deltas)
        )
        existing_alerts = alert_log.recall(movements, batch_id)
        is_before_cutoff = _encode_load_time(col("loaded_at")) < cutoff
        months = materialize(
            _find_candidate_months(
                movements,
                opening_totals,
                existing_alerts.filter(is_before_cutoff),
                thresholds,
            )
        )
        new_alerts = _add_action_key(
            _find_first_crossings(entries, stored_centers, months)
        ).withColumn("sign", lit(1))
        alert_deltas = _get_active_alerts(
            new_alerts.unionByName(
                existing_alerts.filter(~is_before_cutoff).withColumn("sign", lit(-1))
            )
        )
        run_concurrently(
            spark,
            lambda: alert_log.append(alert_deltas, batch_id),
            lambda: spend_log.append(
                _aggregate_action_totals(movements.withColumn("spent", col("added"))),
                batch_id,
            ),
        )

    run_stream(stream, process_batch, job_dir, pace)
    return alert_log.read().drop("action_key", "sign")
