"""Rest-of-year spend forecasting and clustering of projects by monthly spend profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    size,
    when,
    year,
)

from fundtally.functions.dates import MONTHS
from fundtally.functions.money import or_zero, safe_ratio, total, sum_or_zero
from fundtally.operators.filters import filter_not_null
from fundtally.operators.groups import with_group_totals
from fundtally.operators.hierarchy import get_cost_centers_by_owner
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import get_expense_postings
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize
from fundtally.session import run_concurrently

# Prior strength, as a pseudo-count of postings.
_PRIOR_POSTINGS = 8
# Peer groups bucket projects by their mean year-to-date posting month, in quarter-month steps.
_PEER_GROUPS_PER_MONTH = 4
_KMEANS_SEEDS = (1, 2, 3)


def _aggregate_project_months(postings: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate ``amount`` and ``n_rows`` by month and cost centre, joined to every project that owns the centre."""
    by_month = postings.groupBy(
        "cost_center",
        year("posted_at").alias("year"),
        F.month("posted_at").alias("month_no"),
    )
    totals = by_month.agg(total("amount").alias("amount"), F.count("*").alias("n_rows"))
    return lookup(
        get_cost_centers_by_owner(master, "project"), totals, ["cost_center"], "inner"
    )


def _weighted_posting_count(condition: Column, weight: Column | int = 1) -> Column:
    return or_zero(F.sum(when(condition, col("n_rows") * weight)))


def _shrink_to_prior(
    observed: Column, exposure: Column, prior: Column | float
) -> Column:
    """Shrink ``observed / exposure`` towards ``prior``; lower exposure means stronger shrinkage."""
    return (observed + _PRIOR_POSTINGS * prior) / (exposure + _PRIOR_POSTINGS)


def forecast_rest_of_year_spend(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forecast each project's rest-of-year expense from postings through the closing month, alongside the actual.

    The forecast is mean posting amount * year-to-date posting count * the ratio of rest-of-year to year-to-date
    counts over all previous years. Counts are used because they are far more stable than amounts.
    A small or new project takes its ratio from peers with a similar mean posting month.
    """
    ctx = JobContext(spark, data_dir, period)
    postings = filter_not_null(get_expense_postings(ctx.ledger), "amount").filter(
        year("posted_at") <= period.year
    )
    is_current_year = col("year") == period.year
    is_ytd = col("month_no") <= period.month
    is_observed = ~is_current_year | is_ytd
    amount = col("amount")
    mean_month = _shrink_to_prior(
        _weighted_posting_count(is_ytd, col("month_no")),
        _weighted_posting_count(is_ytd),
        (period.month + 1) / 2,
    )
    history = (
        _aggregate_project_months(postings, ctx.master)
        .groupBy("project")
        .agg(
            sum_or_zero(when(is_current_year & is_ytd, amount)).alias("spent_ytd"),
            sum_or_zero(when(~is_observed, amount)).alias("actual_rest"),
            safe_ratio(
                total(when(is_observed, amount)), _weighted_posting_count(is_observed)
            ).alias("mean_posting"),
            _weighted_posting_count(is_current_year & is_ytd).alias("n_now"),
            _weighted_posting_count(~is_current_year & is_ytd).alias("n_then"),
            _weighted_posting_count(~is_current_year & ~is_ytd).alias("n_after"),
            size(collect_set(when(~is_current_year, col("year")))).alias("n_years"),
            floor(mean_month * _PEER_GROUPS_PER_MONTH).alias("peers"),
        )
        .filter(col("n_now") > 0)
    )
    n_ytd, n_past_ytd, n_past_rest, n_years = map(
        col, ("n_now", "n_then", "n_after", "n_years")
    )

    def estimate_peer_ratio(count: Column, prior: float) -> Column:
        return _shrink_to_prior(
            or_zero(F.sum(when(n_past_ytd > 0, count))), F.sum(n_past_ytd), prior
        )

    uniform_pace = (len(MONTHS) - period.month) / period.month
    peer_ratios = {
        "growth": estimate_peer_ratio(n_ytd * n_years, 1),
        "pace": estimate_peer_ratio(n_past_rest, uniform_pace),
    }
    projects = with_group_totals(materialize(history), ["peers"], **peer_ratios)
    growth, pace = map(col, peer_ratios)
    # Averaging growth-adjusted counts over all years estimates a project's volume better than a single year does.
    baseline = (n_ytd + n_past_ytd * growth) / (n_years + 1)
    n_remaining = when(
        n_past_ytd > 0,
        baseline * _shrink_to_prior(n_past_rest, n_years * baseline / growth, pace),
    ).otherwise(n_ytd * pace)
    forecast = greatest(n_remaining * col("mean_posting"), lit(0.0))
    return projects.select(
        "project", "spent_ytd", "actual_rest", forecast.alias("forecast_rest")
    )


def spend_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    clusters: int = 4,
    min_postings: int = 50,
) -> DataFrame:
    """Cluster projects by their monthly spend shares, which determine the timing of their revenue.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the lowest-cost model is used.
    """
    ctx = JobContext(spark, data_dir, period)
    amount = col("amount")
    shares = [
        safe_ratio(sum_or_zero(when(col("month_no") == month, amount)), total(amount))
        for month in MONTHS
    ]
    profiles = materialize(
        _aggregate_project_months(
            get_expense_postings(ctx.ledger, period.year).filter(amount > 0), ctx.master
        )
        .groupBy("project")
        .agg(F.sum("n_rows").alias("n_rows"), array(*shares).alias("shares"))
        .filter(col("n_rows") >= min_postings)
    )
    if profiles.isEmpty():
        return profiles.select("project", "n_rows", lit(0).alias("cluster_no"))
    features_df = profiles.withColumn("features", array_to_vector("shares"))
    # The default solver fails when there are fewer distinct profiles than clusters.
    make_kmeans = partial(
        KMeans, k=clusters, maxIter=50, solver="row", predictionCol="cluster_no"
    )
    models = run_concurrently(
        spark,
        *(partial(make_kmeans(seed=seed).fit, features_df) for seed in _KMEANS_SEEDS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(features_df).select("project", "n_rows", "cluster_no")
