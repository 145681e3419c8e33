"""Anchor rows: the report rows that carry a project's totals, so columns can be summed without double counting.

By default, a project's anchor is its first row. If an override specifies a unit, every row of that unit is an
anchor instead: two matching rows double-count the project's amount, and with no matching row it is omitted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from fundtally.functions.columns import quoted, sort_key
from fundtally.functions.money import total
from fundtally.operators.joins import lookup

ROW_ORDER = ("action_name", "rule_label", "cost_center", "unit_name")


def is_anchor_unit() -> Column:
    """Return whether a row's unit matches its project's override unit."""
    return coalesce(col("unit_name") == col("anchor_unit"), lit(False))


def _anchor_sort_key(is_preferred: Column) -> Column:
    """Build a struct that sorts preferred rows first, then by the ``ROW_ORDER`` key in its ``row`` field."""
    return struct((~is_preferred).alias("is_other"), sort_key(*ROW_ORDER).alias("row"))


def best_anchor_row() -> Column:
    """Return an aggregate that selects the override unit's first row, falling back to the project's first row."""
    return F.min(_anchor_sort_key(is_anchor_unit()))["row"]


def find_anchors(
    df: DataFrame, overrides: DataFrame, single_anchor: bool = False, **totals: Column
) -> DataFrame:
    """Return one row per project identifying its anchors, with any ``totals`` computed in the same pass.

    Each total is aggregated by action and rule label, then summed over the project. With ``single_anchor``,
    every project gets exactly one anchor, its ``best_anchor_row``.
    """
    candidates = lookup(df, overrides, ["project"]) if single_anchor else df
    min_sort_key = F.min(
        _anchor_sort_key(is_anchor_unit() if single_anchor else lit(True))
    ).alias("best")
    projects = (
        candidates.groupBy("project", "action_name", "rule_label")
        .agg(
            min_sort_key, *(aggregate.alias(name) for name, aggregate in totals.items())
        )
        .groupBy("project")
        .agg(
            F.min("best")["row"].alias("anchor_row"),
            *(total(name).alias(name) for name in totals)
        )
    )
    if single_anchor:
        return projects.withColumn("anchor_unit", lit(None))
    return projects.join(overrides, "project", "left")


def flag_anchor_rows(df: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join the output of ``find_anchors`` to add ``is_anchor`` and any project totals."""
    is_first = sort_key(*ROW_ORDER) == col("anchor_row")
    is_anchor = when(isnull("anchor_unit"), is_first).otherwise(is_anchor_unit())
    return (
        lookup(df, anchors, ["project"])
        .withColumn("is_anchor", is_anchor)
        .drop("anchor_unit", "anchor_row")
    )


def mask_repeated_totals(
    df: DataFrame, columns: Collection[str], flag_col: str = "is_anchor"
) -> DataFrame:
    """Set project totals to 0 on unflagged rows. Columns missing from the DataFrame are ignored."""
    existing_columns = [name for name in df.columns if name in columns]
    return df.withColumns(
        {
            name: when(col(flag_col), quoted(name)).otherwise(0)
            for name in existing_columns
        }
    )
