"""Skew-resistant alternatives to window functions that would shuffle an entire group into one task.

A single project or cost centre can account for a third of a table. Groups are therefore aggregated, using Spark's
map-side partial aggregation, and the result is joined back with ``lookup``, which allows hot keys to be split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, shiftright

from fundtally.functions.columns import sort_key
from fundtally.functions.money import safe_ratio, total
from fundtally.operators.joins import lookup

# Each histogram band is about 3% wide, so all amounts up to 10^16 fit in 1,200 bands.
_BANDS_PER_LOG_UNIT = 32


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add named group-level aggregates to every row. Null keys form their own group."""
    totals = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(rows, totals, keys, match_nulls=True)


def percent_of_group(
    rows: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    total_col: str = "group_total",
) -> DataFrame:
    """Add the group's total and each row's ``percent_share`` of it; the share is null where the total is 0."""
    with_totals = with_group_totals(rows, keys, **{total_col: total(amount_col)})
    return with_totals.withColumn(
        "percent_share", 100 * safe_ratio(amount_col, total_col)
    )


def flag_first_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str = "is_first",
) -> DataFrame:
    """Flag each group's first row, sorting nulls last. ``order_by`` must uniquely identify rows within a group."""
    with_min_key = with_group_totals(
        rows, keys, **{flag_col: F.min(sort_key(*order_by))}
    )
    return with_min_key.withColumn(flag_col, col(flag_col) == sort_key(*order_by))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark pushes down the limit and shuffles at most ``n`` rows per group and input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def preview_rows(rows: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1 in ``row_no``, without a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(row_number.alias("row_no"), "*")


def group_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, min_size: int = 1
) -> DataFrame:
    """Compute the exact lower ``median`` and the ``size`` of each group with at least ``min_size`` observations.

    ``counts`` is a frequency table: each row holds a non-negative ``value_col`` and its ``count``. A histogram
    locates the narrow band containing the median, and only that band is sorted.
    """
    count = col("count")
    cumulative_count = col("through")
    banded = counts.withColumn("band", floor(log1p(value_col) * _BANDS_PER_LOG_UNIT))
    band_window = Window.partitionBy(*keys).orderBy("band")
    median_band = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumn(
            "size",
            F.sum(count).over(
                band_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        )
        .withColumn(
            "position",
            shiftright(col("size") + 1, 1) - F.sum(count).over(band_window) + count,
        )
        .filter((col("size") >= min_size) & col("position").between(1, count))
        .drop("count")
    )
    value_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(banded, median_band, [*keys, "band"], "inner", match_nulls=True)
        .withColumn("through", F.sum(count).over(value_window))
        .filter(col("position").between(cumulative_count - count + 1, cumulative_count))
        .select(*keys, "size", col(value_col).alias("median"))
    )
