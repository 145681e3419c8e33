"""Reconcile revenue between the ledger and the planning cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    nullif,
    when,
    zeroifnull,
)

from fundtally.functions.codes import CENTER_CODE_LENGTH, code_suffix
from fundtally.functions.money import total, sum_or_zero
from fundtally.operators import cube, ledger
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import build_leaf_paths
from fundtally.operators.joins import lookup
from fundtally.operators.sets import union_by_name
from fundtally.period import Period
from fundtally.plans.books import JobContext, SnapshotNotFoundError


def _aggregate_booked_revenue(ctx: JobContext) -> DataFrame:
    """Sum year-to-date revenue by account, attributed to the first project by name that owns its cost centre."""
    postings_df = ledger.filter_ledger_scope(
        ctx.ledger, ctx.period.year, ctx.period.month, ledger.REVENUE
    )
    entries_df = ledger.once_per_entry(
        filter_not_null(postings_df, "amount"), "account_code", "amount"
    )
    accounts_df = entries_df.groupBy("account_code").agg(
        total("amount").alias("booked"), count("*").alias("n_entries")
    )
    account_code = col("account_code")
    nature_code = nullif(
        left(account_code, length(account_code) - CENTER_CODE_LENGTH - 1), lit("")
    )
    owners_df = (
        build_leaf_paths(ctx.master)
        .groupBy("cost_center")
        .agg(F.min("project").alias("project"))
    )
    parsed_df = accounts_df.withColumns(
        {"cost_center": code_suffix(account_code), "nature_code": nature_code}
    )
    return lookup(parsed_df, owners_df, ["cost_center"])


def booked_revenue_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = Period()
) -> DataFrame:
    """Compare year-to-date booked revenue in the ledger with executed revenue in the cube, by project and nature.

    Cube amounts come from the month's latest snapshot. If the month has no snapshot, all revenue is ``ledger_only``.
    """
    ctx = JobContext(spark, data_dir, period)
    try:
        executed_df = cube.executed_revenue(ctx.snapshot_plan)
    except SnapshotNotFoundError:
        executed_df = cube.executed_revenue(ctx.plan).limit(0)
    difference = sum_or_zero("booked") - sum_or_zero("revenue_actual")
    status = (
        when(count("revenue_actual") == 0, "ledger_only")
        .when(count("booked") == 0, "cube_only")
        .when(difference == 0, "agrees")
        .otherwise("differs")
    )
    return (
        union_by_name([_aggregate_booked_revenue(ctx), executed_df])
        .groupBy("project", "nature_code")
        .agg(
            sum_or_zero("booked").alias("booked"),
            zeroifnull(F.sum("n_entries")).alias("n_entries"),
            sum_or_zero("revenue_actual").alias("executed"),
            difference.alias("difference"),
            status.alias("status"),
        )
    )
