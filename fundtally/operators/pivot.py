"""Pivot budgeted revenue into one column per funding source."""

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from fundtally.functions.money import or_zero, total
from fundtally.operators.filters import filter_not_null

# Maps report column names to revenue natures for the three main funding sources.
MAIN_SOURCES = {
    "revenue_national": "Repasse Nacional",
    "revenue_grants": "Acordos, Doações e Apoios",
    "revenue_companies": "Empresas Atendidas",
}


def collect_natures(revenue: DataFrame) -> list[str]:
    """Collect the distinct natures, sorted. Raise ``ValueError`` if they exceed ``spark.sql.pivotMaxValues``."""
    max_values = int(revenue.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        filter_not_null(revenue, "nature")
        .select("nature")
        .distinct()
        .orderBy("nature")
        .take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValueError(
            f"There are more than {max_values} revenue natures; raise spark.sql.pivotMaxValues"
        )
    return [row.nature for row in rows]


def build_nature_column_map(
    natures: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map a unique column name to each nature, adding a numeric suffix on case-insensitive name collisions."""
    used_names = {"", *(name.lower() for name in taken)}
    columns = {}
    for nature in natures:
        candidates = chain([nature], (f"{nature} ({n})" for n in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        columns[name] = nature
    return columns


def pivot_revenue(
    revenue: DataFrame,
    sources: Mapping[str, str] | None = None,
    total_col: str = "revenue_total",
) -> DataFrame:
    """Pivot revenue cells to one row per project and one column per source (by default all natures, sorted).

    Columns are extracted from a per-project map of natures, so the aggregation cost does not depend on the column
    count. Missing values default to 0. ``total_col`` sums all natures, including those without a column.
    """
    cells = filter_not_null(revenue, "project", "nature")
    if sources is None:
        sources = build_nature_column_map(
            collect_natures(cells), taken=["project", total_col]
        )
    by_nature = map_from_entries(collect_list(struct("nature", "amount"))).alias(
        "by_nature"
    )
    columns = [
        or_zero(col("by_nature")[nature]).alias(name)
        for name, nature in sources.items()
    ]
    # A project has at most one cell per snapshot and nature code, so both aggregations can share one shuffle.
    return (
        cells.repartition("project")
        .groupBy("project", "nature")
        .agg(total("revenue_budget").alias("amount"))
        .groupBy("project")
        .agg(by_nature, total("amount").alias(total_col))
        .select("project", *columns, total_col)
    )
