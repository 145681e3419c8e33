"""Approximate aggregations computed in a single ledger scan. Only bounded-size sketches are shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    spark_partition_id,
    year,
)

from fundtally.functions.codes import extract_nature_code
from fundtally.functions.money import AMOUNT_TYPE, CENT
from fundtally.operators.filters import filter_not_null
from fundtally.operators.ledger import get_expense_postings
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# This sketch size keeps the normalized rank error below 0.04% with 99% confidence.
_KLL_K = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_NUM_MERGE_BUCKETS = 256


def _aggregate_in_two_stages(
    df: DataFrame,
    group_keys: Sequence[str],
    **aggregations: tuple[Column, Callable[[str], Column]]
) -> DataFrame:
    """Aggregate in two stages, given a partial aggregate and a merge function for each output column.

    Each input partition emits a sketch per key. A single-stage merge would send all of a hot key's sketches to one task.
    """
    return (
        df.groupBy(
            *group_keys,
            (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("merge_group")
        )
        .agg(
            *(
                partial_agg.alias(name)
                for name, (partial_agg, _) in aggregations.items()
            )
        )
        .groupBy(*group_keys)
        .agg(
            *(
                merge_fn(name).alias(name)
                for name, (_, merge_fn) in aggregations.items()
            )
        )
    )


def approx_active_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of accounts and cost centres with expense per month, and of centres year to date."""
    postings_df = filter_not_null(
        get_expense_postings(JobContext(spark, data_dir).ledger),
        "posted_at",
        "account_code",
    )
    monthly_sketches_df = _aggregate_in_two_stages(
        postings_df.withColumns(
            {"fiscal_year": year("posted_at"), "month_no": month("posted_at")}
        ),
        ["fiscal_year", "month_no"],
        n_rows=(count("*"), F.sum),
        accounts=(hll_sketch_agg("account_code", _HLL_LG_CONFIG_K), hll_union_agg),
        centers=(hll_sketch_agg("cost_center", _HLL_LG_CONFIG_K), hll_union_agg),
    )
    ytd_window = Window.partitionBy("fiscal_year").orderBy("month_no")
    return monthly_sketches_df.select(
        "fiscal_year",
        "month_no",
        "n_rows",
        hll_sketch_estimate("accounts").alias("accounts_month"),
        hll_sketch_estimate("centers").alias("centers_month"),
        hll_sketch_estimate(hll_union_agg("centers").over(ytd_window)).alias(
            "centers_ytd"
        ),
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the median and upper percentiles of posting amounts per expense nature, for use as review thresholds.

    The sketch stores integer cents, so each estimate is an actual posted amount.
    """
    postings_df = get_expense_postings(JobContext(spark, data_dir).ledger, period.year)
    nature_sketches_df = _aggregate_in_two_stages(
        filter_not_null(
            postings_df.withColumn("nature_code", extract_nature_code("account_code")),
            "nature_code",
            "amount",
        ),
        ["nature_code"],
        n_rows=(count("*"), F.sum),
        min_amount=(F.min("amount"), F.min),
        max_amount=(F.max("amount"), F.max),
        cents=(
            kll_sketch_agg_bigint((col("amount") * 100).cast("bigint"), _KLL_K),
            kll_merge_agg_bigint,
        ),
    )
    quantiles = {
        name: (kll_sketch_get_quantile_bigint("cents", lit(probability)) * CENT).cast(
            AMOUNT_TYPE
        )
        for name, probability in _QUANTILES.items()
    }
    return nature_sketches_df.withColumns(quantiles).drop("cents")


def approx_frequent_amounts(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find the most frequent expense amounts, which can indicate estimated or split payments.

    The result includes every amount whose relative frequency among positive postings is at least ``min_support``,
    and none below half that threshold.
    """
    # The frequency error is at most 3.5 / max_items_tracked, within the min_support / 4 margin on each side of the cutoff.
    max_items_tracked = lit(int(20 / min_support))
    top_k = lit(int(2 / min_support))
    sketch_df = _aggregate_in_two_stages(
        get_expense_postings(JobContext(spark, data_dir).ledger).filter(
            col("amount") > 0
        ),
        ["kind"],
        n_total=(count("*"), F.sum),
        sketch=(
            call_function("approx_top_k_accumulate", col("amount"), max_items_tracked),
            lambda name: call_function(
                "approx_top_k_combine", col(name), max_items_tracked
            ),
        ),
    )
    return (
        sketch_df.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "n_total",
        )
        .toDF("amount", "n_estimated", "n_total")
        .filter(col("n_estimated") >= 0.75 * min_support * col("n_total"))
    )
