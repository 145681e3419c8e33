"""Slices of the planning cube, computed from its fact table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull

from fundtally.functions.money import safe_ratio, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.joins import lookup

REVENUE_MEASURES = ("revenue_budget", "revenue_actual")
MEASURES = (
    *REVENUE_MEASURES,
    "expense_budget",
    "expense_planned",
    "expense_actual_csn",
)
REVENUE_GRAIN = ("snapshot_label", "project", "nature_code", "nature")
EXPENSE_GRAIN = ("snapshot_label", "project", "action_name")


def filter_slicer(
    facts: DataFrame, entity_id: int | None, start_month: int, end_month: int
) -> DataFrame:
    """Filter facts to an inclusive range of ``yyyymm`` months and one entity, or all entities if ``None``."""
    facts = facts.filter(col("year_month").between(start_month, end_month))
    return facts if entity_id is None else facts.filter(col("entity_id") == entity_id)


def filter_plan_year(
    facts: DataFrame, year: int, entity_id: int | None = None
) -> DataFrame:
    """Filter facts to the twelve months of a plan year."""
    return filter_slicer(facts, entity_id, year * 100 + 1, year * 100 + 12)


def with_month_no(facts: DataFrame) -> DataFrame:
    """Add ``month_no``, the month that a fact is planned for."""
    return facts.withColumn("month_no", col("year_month") % 100)


def get_distinct_projects(facts: DataFrame) -> DataFrame:
    """Return the distinct non-null projects in the facts."""
    return filter_not_null(facts, "project").select("project").distinct()


def aggregate_cube(
    facts: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by the given dimensions, treating null as a separate member."""
    return facts.groupBy(*dimensions).agg(
        *(total(measure).alias(measure) for measure in measures)
    )


def get_nonempty_cells(
    facts: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the cells of a slice with at least one non-null measure; zero counts as non-empty.

    Grouping only produces combinations present in the facts, which avoids a cross join of the dimensions.
    """
    return aggregate_cube(
        facts.filter(reduce(operator.or_, map(isnotnull, measures))),
        dimensions,
        measures,
    )


def get_positive_cells(
    facts: DataFrame, dimensions: Sequence[str], measure: str
) -> DataFrame:
    """Return the cells with a positive total. Negative facts still count towards the total."""
    return get_nonempty_cells(facts, dimensions, [measure]).filter(col(measure) > 0)


def filter_nonempty_members(
    members: DataFrame, facts: DataFrame, key: str, measure: str
) -> DataFrame:
    """Keep dimension members that have at least one fact with a non-null measure."""
    return lookup(
        members, filter_not_null(facts, measure).select(key).distinct(), [key], "semi"
    )


def budgeted_revenue(facts: DataFrame) -> DataFrame:
    """Return positive budgeted revenue totals by snapshot, project and nature."""
    return get_positive_cells(facts, REVENUE_GRAIN, "revenue_budget")


def executed_revenue(facts: DataFrame) -> DataFrame:
    """Return positive actual revenue totals by snapshot, project and nature."""
    return get_positive_cells(facts, REVENUE_GRAIN, "revenue_actual")


def budgeted_expense(facts: DataFrame) -> DataFrame:
    """Return budgeted expense by snapshot, project and action, including zero and negative totals."""
    return get_nonempty_cells(facts, EXPENSE_GRAIN, ["expense_budget"])


def monthly_plan_ratio(facts: DataFrame) -> DataFrame:
    """Return monthly actual expense, budgeted revenue, planned expense and the revenue / planned expense ratio."""
    cells = get_nonempty_cells(
        with_month_no(facts),
        ["snapshot_label", "project", "month_no"],
        ["expense_actual_csn", "revenue_budget", "expense_planned"],
    )
    return cells.withColumn(
        "plan_ratio", safe_ratio("revenue_budget", "expense_planned")
    )


def flatten_star(
    facts: DataFrame, entities: DataFrame, natures: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add ``entity_name``, ``zone_name``, ``taken_on`` and ``nature_group``, keeping facts with unmatched keys."""
    parents = natures.select(
        col("nature_code").alias("parent_code"), col("caption").alias("nature_group")
    )
    nature_groups = lookup(natures, parents, ["parent_code"]).select(
        "nature_code", "nature_group"
    )
    return (
        facts.withColumn("fiscal_year", floor(col("year_month") / 100))
        .transform(lookup, entities, ["entity_id"])
        .transform(lookup, snapshots, ["snapshot_label", "fiscal_year"])
        .transform(lookup, nature_groups, ["nature_code"])
        .drop("fiscal_year")
    )
