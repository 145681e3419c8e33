"""Accrual estimates for expense that has been incurred but not yet loaded as of closing day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    posexplode,
    product,
    when,
    year,
)

from fundtally.functions.dates import CLOSING_DAY, timestamp_ntz_literal, month_start
from fundtally.functions.money import total, sum_or_zero
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import get_cost_centers_by_owner
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import get_expense_postings
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize

# Prior strength: at this many expected late postings, a project's late rate and the global rate have equal weight.
_PRIOR_LATE_POSTINGS = 3.0


def _estimate_delay_curve(observed_delays: DataFrame) -> DataFrame:
    """Estimate the cumulative share of postings ``loaded``, and loaded ``late``, by each ``age`` in days.

    Delays are right-truncated: recent postings cannot show long delays, so raw frequencies would understate them.
    Instead, each delay's rate is computed among postings with at least that age and at most that delay, and the
    complements of these rates are multiplied from the longest delay down. The windows run over one row per day.
    """
    daily_counts = (
        observed_delays.select(
            "n_rows", posexplode(array("delay", "age")).alias("is_age", "age")
        )
        .groupBy("age")
        .agg(
            F.sum(col("n_rows") * (1 - col("is_age"))).alias("n_delayed"),
            F.sum(col("n_rows") * col("is_age")).alias("n_aged"),
        )
    )
    n_delayed = col("n_delayed")
    n_aged = col("n_aged")
    loaded_share = col("loaded")
    # Add one to the risk set so that a delay observable in only a few old postings cannot get a rate of 1.
    n_at_risk = F.sum(n_delayed - n_aged).over(Window.orderBy("age")) + n_aged + 1
    longer_delays_window = Window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_late_share = when(
        col("age") >= CLOSING_DAY, loaded_share * col("rate")
    ).otherwise(0)
    return (
        daily_counts.withColumn("rate", n_delayed / n_at_risk)
        .withColumn(
            "loaded",
            coalesce(product(1 - col("rate")).over(longer_delays_window), lit(1.0)),
        )
        .select(
            "age",
            "loaded",
            F.sum(daily_late_share).over(Window.orderBy("age")).alias("late"),
        )
    )


def late_expense_accrual(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate how much of each project's year-to-date expense has not been loaded at month-end close.

    The model is fitted only on postings loaded before the close, across all years. Each loaded posting of this year
    implies an expected number of missing ones, based on its age. That count is scaled by the project's lateness factor
    and multiplied by its mean posting amount. ``actual_late`` is the amount actually loaded since the close.
    """
    ctx = JobContext(spark, data_dir, period)
    period_end = month_start(period.year, period.month + 1)
    cutoff = timestamp_ntz_literal(period_end + timedelta(days=CLOSING_DAY - 1))
    posted_at = col("posted_at")
    loaded_before_cutoff = col("loaded_at") < cutoff
    in_period = col("in_period")
    delay_totals = materialize(
        filter_not_null(get_expense_postings(ctx.ledger), "amount", "posted_at")
        .groupBy(
            "cost_center",
            (
                (year(posted_at) == period.year)
                & (posted_at < timestamp_ntz_literal(period_end))
            ).alias("in_period"),
            greatest(datediff(cutoff, posted_at) - 1, lit(0)).alias("age"),
            when(
                loaded_before_cutoff, greatest(datediff("loaded_at", posted_at), lit(0))
            ).alias("delay"),
        )
        .agg(total("amount").alias("amount"), count("*").alias("n_rows"))
    )
    is_observed = isnotnull("delay")
    amount = col("amount")
    n_rows = col("n_rows")
    # Sum expected counts as decimals so that estimates do not depend on row order.
    metrics = {
        "n_known": when(is_observed, n_rows),
        "n_late": when(col("delay") >= CLOSING_DAY, n_rows).otherwise(0),
        "n_usually_late": when(is_observed, n_rows * col("late") / col("loaded")).cast(
            "decimal(28,9)"
        ),
        "n_missing": when(
            is_observed & in_period, n_rows * (1 / col("loaded") - 1)
        ).cast("decimal(28,9)"),
        "known_total": when(is_observed, amount),
        "known_ytd": when(is_observed & in_period, amount),
        "actual_late": when(~is_observed & in_period, amount),
    }
    totals_with_curve = lookup(
        delay_totals,
        materialize(_estimate_delay_curve(delay_totals.filter(is_observed))),
        ["age"],
    )
    center_totals = totals_with_curve.groupBy("cost_center").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )

    sums = {name: F.sum(name).cast("double") for name in metrics}
    lateness_factor = (sums["n_late"] + _PRIOR_LATE_POSTINGS) / (
        sums["n_usually_late"] + _PRIOR_LATE_POSTINGS
    )
    return (
        lookup(
            get_cost_centers_by_owner(ctx.master, "project"),
            center_totals,
            ["cost_center"],
            "inner",
        )
        .groupBy("project")
        .agg(
            total("known_ytd").alias("known_ytd"),
            sum_or_zero("actual_late").alias("actual_late"),
            (
                sums["n_missing"]
                * lateness_factor
                * sums["known_total"]
                / sums["n_known"]
            ).alias("estimated_late"),
        )
        .filter(isnotnull("known_ytd"))
    )
