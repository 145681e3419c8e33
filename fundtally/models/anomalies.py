"""Anomaly scoring and ranking for ledger postings.

A histogram is built for each feature from the postings themselves. A value's surprisal, in bits, measures its
rarity relative to the most frequent value among comparable postings. A posting's score is the sum of its feature
surprisals (Goldstein and Dengel, "Histogram-based Outlier Score", 2012), so every score can be explained by its
top contributing feature.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    datediff,
    desc,
    element_at,
    floor,
    hour,
    lit,
    log2,
    minute,
    octet_length,
    signum,
    when,
    year,
)

from fundtally.functions.codes import extract_nature_code, code_suffix, path_prefix
from fundtally.functions.money import or_zero
from fundtally.operators.groups import with_group_totals
from fundtally.operators.hierarchy import get_known_codes
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import get_expense_postings, once_per_entry
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize
from fundtally.session import run_concurrently

_DISPLAY_COLUMNS = ("posted_at", "account_code", "amount")

# Maps each feature to the columns that define its comparison group.
_FEATURE_CONTEXT_COLUMNS = {
    "size": ("nature",),
    "nature": ("project_code",),
    "center_state": (),
    "time_of_day": (),
    "load_delay": (),
    "memo_length": ("nature",),
}
_UNKNOWN_SENTINEL = -1000


def _signed_log_bucket(value: Column) -> Column:
    """Return a signed bucket index, with buckets doubling in width away from zero."""
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int")


def _with_features(postings: DataFrame, master: DataFrame) -> DataFrame:
    """Deduplicate postings by entry and add feature columns. Missing values are treated as a separate category."""
    features = {
        "size": _signed_log_bucket(col("amount").cast("double")),
        "nature": extract_nature_code("account_code"),
        "center_state": col("is_live").cast("int"),
        "time_of_day": (hour("posted_at") + minute("posted_at") > 0).cast("int"),
        "project_code": path_prefix("cost_center", 1),
    }
    # Compute these before deduplication to avoid shuffling the memo text.
    pre_dedup_features = {
        "load_delay": _signed_log_bucket(datediff("loaded_at", "posted_at")),
        "memo_length": _signed_log_bucket(floor(octet_length("memo") / 16)),
    }
    return (
        once_per_entry(
            postings.withColumns(pre_dedup_features),
            *_DISPLAY_COLUMNS,
            *pre_dedup_features,
        )
        .withColumn("cost_center", code_suffix("account_code"))
        .transform(lookup, get_known_codes(master), ["cost_center"])
        .withColumns(features)
        .fillna(_UNKNOWN_SENTINEL, [*features, *pre_dedup_features])
        .fillna("", list(features))
        .drop("cost_center", "is_live")
    )


def _compute_surprisal(entries: DataFrame, trait: str) -> DataFrame:
    """Compute the surprisal of each value of a feature, in hundredths of a bit, omitting values where it is zero."""
    counts = entries.groupBy(
        "fiscal_year", *_FEATURE_CONTEXT_COLUMNS[trait], trait
    ).count()
    counts = with_group_totals(
        counts,
        ["fiscal_year", *_FEATURE_CONTEXT_COLUMNS[trait]],
        commonest=F.max("count"),
    )
    surprisal = floor(100 * log2(col("commonest") / col("count")))
    return materialize(
        counts.filter(surprisal > 0)
        .withColumn(f"{trait}_surprise", surprisal)
        .drop("count", "commonest")
    )


def score_postings(postings: DataFrame, master: DataFrame) -> DataFrame:
    """Return each entry's anomaly ``score`` in bits within its year, with the top feature as ``main_reason``."""
    entries = materialize(
        _with_features(postings, master).withColumn("fiscal_year", year("posted_at"))
    )
    histograms = run_concurrently(
        postings.sparkSession,
        *(
            partial(_compute_surprisal, entries, feature)
            for feature in _FEATURE_CONTEXT_COLUMNS
        ),
    )
    for (feature, context_columns), histogram in zip(
        _FEATURE_CONTEXT_COLUMNS.items(), histograms
    ):
        entries = lookup(entries, histogram, ["fiscal_year", *context_columns, feature])
    surprisals = array(
        *(or_zero(f"{feature}_surprise") for feature in _FEATURE_CONTEXT_COLUMNS)
    )
    score = (
        sum(or_zero(f"{feature}_surprise") for feature in _FEATURE_CONTEXT_COLUMNS)
        / 100
    )
    top_feature = element_at(
        lit(list(_FEATURE_CONTEXT_COLUMNS)),
        array_position(surprisals, array_max(surprisals)).cast("int"),
    )
    return entries.select(
        "entry_id",
        *_DISPLAY_COLUMNS,
        score.alias("score"),
        when(score > 0, top_feature).alias("main_reason"),
    )


def posting_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    min_score: float = 10.0,
) -> DataFrame:
    """Score all of the year's expense postings by amount, account, timing and memo, and rank the anomalies.

    A score of ten bits means a posting is about 1,000 times rarer than the most typical one. Ties share a
    ``rank_no``, which is computed over the few thousand distinct scores rather than over the postings.
    """
    ctx = JobContext(spark, data_dir, period)
    scored = score_postings(get_expense_postings(ctx.ledger, period.year), ctx.master)
    anomalies = materialize(scored.filter(col("score") >= min_score))
    rank_window = Window.partitionBy("fiscal_year").orderBy(desc("score"))
    ranks = (
        anomalies.groupBy(year("posted_at").alias("fiscal_year"), "score")
        .count()
        .select(
            "score",
            (F.sum("count").over(rank_window) - col("count") + 1).alias("rank_no"),
        )
    )
    return lookup(anomalies, ranks, ["score"], "inner")
