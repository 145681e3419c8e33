"""Audit checks on individual ledger postings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    isnotnull,
    isnull,
    last,
    last_day,
    length,
    octet_length,
    sha2,
    when,
    year,
)

from fundtally.functions.codes import CENTER_CODE_LENGTH, code_suffix
from fundtally.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from fundtally.operators.filters import filter_not_null
from fundtally.operators.groups import group_median
from fundtally.operators.joins import lookup
from fundtally.operators.ledger import EXPENSE, REVENUE, TRANSFER, once_per_entry
from fundtally.operators.ordered import OrderedGroups
from fundtally.operators.quarantine import STATUS_OK
from fundtally.scratch import materialize

_DIGEST_LENGTH = 64


def validate_postings(ledger: DataFrame) -> DataFrame:
    """Validate postings for the close, adding ``cost_center`` and a ``status`` of ``ok`` or the first failed check."""
    code, kind = col("account_code"), col("kind")
    status = (
        when(isnull("posted_at"), "no_date")
        .when(
            code.isNull() | (length(code) < CENTER_CODE_LENGTH) | code.endswith(" "),
            "bad_code",
        )
        .when(kind.isNull() | ~kind.isin(EXPENSE, REVENUE, TRANSFER), "bad_kind")
        .when(isnull("amount"), "no_amount")
        .otherwise(STATUS_OK)
    )
    cost_center = code_suffix(code).alias("cost_center")
    return ledger.select(
        "entry_id", "posted_at", cost_center, "kind", "amount", status.alias("status")
    )


def find_duplicates(postings: DataFrame) -> DataFrame:
    """Return one row per group of distinct entries sharing a date, account, positive amount and memo."""
    # Memos can be many kilobytes, so hash long ones before the shuffle. Unhashed memos are too short to equal a digest.
    memo_key = when(octet_length("memo") < _DIGEST_LENGTH, col("memo")).otherwise(
        sha2("memo", 256)
    )
    key_cols = ["posted_at", "account_code", "amount"]
    excess = (col("amount") * (col("n_entries") - 1)).cast(TOTAL_TYPE)
    return (
        filter_not_null(postings, "posted_at", "account_code")
        .filter(col("amount") > 0)
        .withColumn("memo", memo_key)
        .transform(once_per_entry, *key_cols, "memo")
        .groupBy(*key_cols, "memo")
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            count("*").alias("n_entries"),
        )
        .filter(col("n_entries") > 1)
        .select(
            "first_entry_id",
            "last_entry_id",
            *key_cols,
            "n_entries",
            excess.alias("excess"),
        )
    )


def match_reversals(postings: DataFrame, lookback_days: int) -> DataFrame:
    """Match each negative entry to the latest with the same account and opposite amount within ``lookback_days``.

    Entries are pre-aggregated to one row per account, absolute amount and day. This avoids a many-to-many join on
    recurring amounts and limits each window partition to one row per day.
    """
    amount = col("amount")
    join_keys = ["account_code", "size"]
    entries = filter_not_null(postings, "posted_at", "account_code").select(
        "entry_id",
        "account_code",
        "amount",
        F.abs(amount).alias("size"),
        col("posted_at").cast("date").alias("day"),
    )
    reversals = materialize(entries.filter(amount < 0).distinct())
    window = Window.partitionBy(*join_keys).orderBy("day")
    originals = (
        lookup(entries, reversals.select(*join_keys).distinct(), join_keys, "semi")
        .groupBy(*join_keys, "day")
        .agg(F.max(when(amount > 0, col("entry_id"))).alias("last_id"))
        .select(
            *join_keys,
            "day",
            last("last_id", ignorenulls=True).over(window).alias("original_id"),
            F.max(when(isnotnull("last_id"), col("day")))
            .over(window)
            .alias("original_day"),
        )
        .filter(datediff("day", "original_day") <= lookback_days)
    )
    return lookup(reversals, originals, [*join_keys, "day"]).select(
        col("entry_id").alias("reversal_id"),
        "amount",
        "original_id",
        datediff("day", "original_day").alias("days_apart"),
        (last_day("day") != last_day("original_day")).alias("crosses_month"),
    )


def find_outliers(
    postings: DataFrame, min_entries: int, mad_threshold: int
) -> DataFrame:
    """Find positive entries more than ``mad_threshold`` median absolute deviations above their cost centre's median."""
    keys, amount = ["cost_center"], col("amount")
    positive = filter_not_null(postings, "account_code").filter(amount > 0)
    counts = materialize(
        once_per_entry(positive, *keys, "amount").groupBy(*keys, "amount").count()
    )
    medians = group_median(counts, keys, "amount", min_entries).toDF(
        *keys, "n_entries", "median_amount"
    )
    deviation = F.abs(amount - col("median_amount")).cast(AMOUNT_TYPE)
    deviations = materialize(
        lookup(counts, medians, keys, "inner")
        .withColumn("deviation", deviation)
        .drop("amount")
    )
    stats = (
        group_median(deviations, medians.columns, "deviation")
        .drop("size")
        .toDF(*medians.columns, "median_deviation")
    )
    is_outlier = amount > col("median_amount") + mad_threshold * col("median_deviation")
    return (
        lookup(positive.select("entry_id", *keys, "amount"), stats, keys, "inner")
        .filter(is_outlier)
        .distinct()
    )


def monetary_unit_sample(
    postings: DataFrame, interval: Decimal, start: Decimal
) -> DataFrame:
    """Sample the entries at which a year's running total of positive amounts, by entry id, reaches a selection point.

    Points fall at ``start`` and every ``interval`` after it, so selection probability grows with the amount.
    """
    if not 0 < start <= interval:
        raise ValueError("The first selection point must lie within the first interval")

    def count_selection_points(running_total: Column) -> Column:
        # At this precision, Spark keeps enough decimal places in the quotient for the floor to be exact.
        return floor(
            (running_total + (interval - start)).cast("decimal(24,2)") / interval
        ).cast("bigint")

    positive = postings.filter(col("amount") > 0).withColumn(
        "fiscal_year", year("posted_at")
    )
    entries = once_per_entry(positive, "fiscal_year", "account_code", "amount")
    cumulative = col("running_total")
    return (
        OrderedGroups.by_id(entries, ["fiscal_year"], "entry_id")
        .with_running_totals(running_total="amount")
        .withColumn(
            "n_points",
            count_selection_points(cumulative)
            - count_selection_points(cumulative - col("amount")),
        )
        .filter(col("n_points") > 0)
        .select(
            "entry_id",
            "account_code",
            "amount",
            cumulative.cast(TOTAL_TYPE),
            "n_points",
        )
    )
