"""Allocation of a group-level amount across the group's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from fundtally.functions.money import or_zero, rounded_ratio, safe_ratio, total
from fundtally.operators.groups import with_group_totals
from fundtally.operators.joins import lookup
from fundtally.operators.ordered import OrderedGroups


def prorate_to_the_cent(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    amount: str,
    numerator: str,
    denominator: str,
) -> DataFrame:
    """Add ``allocated``: the amount times a group-level ratio, rounded to cents while preserving the group total.

    The rounded rows may not sum to the group's rounded total. The difference is assigned to the row with the largest
    absolute amount, with ties broken by smallest ``row_id``, and reported as ``remainder``.
    """
    priority = struct((-F.abs(amount)).alias("size"), row_id)
    rounded_total = rounded_ratio(total(amount) * F.max(numerator), F.max(denominator))
    df = df.withColumn(
        "allocated", rounded_ratio(col(amount) * col(numerator), denominator)
    )
    df = with_group_totals(
        df, keys, remainder=rounded_total - total("allocated"), taker=F.min(priority)
    )
    remainder = when(priority == col("taker"), col("remainder")).otherwise(0)
    return df.withColumns(
        {"allocated": col("allocated") + remainder, "remainder": remainder}
    ).drop("taker")


def allocate_with_caps(
    df: DataFrame,
    budgets: DataFrame,
    keys: Sequence[str],
    row_id: str,
    weight: str,
    cap: str,
) -> DataFrame:
    """Add ``allocated``: the group's budget (``pot``) split by weight, redistributing any excess over a row's cap.

    Weights and caps must be positive. A group without a budget is allocated 0, and any budget above the sum of
    the caps is left unallocated.

    This is water-filling: rows reach their caps in order of cap / weight. Assuming that all preceding rows are
    capped gives each row a candidate factor, remaining budget / remaining weight. A wrong assumption can only
    underestimate the factor, so the maximum is correct and no iteration is needed.
    """
    ordered_groups = OrderedGroups.by_ranges(
        df.withColumn("fills_at", safe_ratio(cap, weight)), keys, ["fills_at", row_id]
    )
    materialized_df = ordered_groups.rows.select(df.columns)
    running_totals = ordered_groups.with_running_totals(caps=cap, weights=weight)
    group_totals = (
        materialized_df.groupBy(*keys)
        .agg(total(weight).alias("all_weights"))
        .join(budgets, list(keys), "left")
    )
    remaining_budget = or_zero("pot") - (col("caps") - col(cap))
    remaining_weight = col("all_weights") - (col("weights") - col(weight))
    factor = F.max(safe_ratio(remaining_budget, remaining_weight)).alias("factor")
    factors = lookup(running_totals, group_totals, keys).groupBy(*keys).agg(factor)
    allocated = least(col(cap).cast("double"), col(weight) * col("factor"))
    return (
        lookup(materialized_df, factors, keys)
        .withColumn("allocated", allocated)
        .drop("factor")
    )
