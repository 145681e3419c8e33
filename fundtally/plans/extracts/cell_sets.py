"""Jobs that process cell sets exported from the planning cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from fundtally.functions.money import parse_amount
from fundtally.operators.filters import filter_snapshot_month
from fundtally.operators.groups import percent_of_group
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.sources.cell_sets import align_cell_sets
from fundtally.sources.tables import read_table


def cell_set_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align exported cell sets of any layout to one schema with short column names, preserving unknown columns."""
    return align_cell_sets(read_table(spark, data_dir, "cube_exports"))


def revenue_mix(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each cell's share of project revenue within its cell set, for the month's snapshots.

    Non-numeric and non-positive cells are dropped. Cells with a null project are kept with a null share.
    """
    cells_df = (
        filter_snapshot_month(cell_set_rename(spark, data_dir), period.month)
        .select(
            "row_id",
            "export_id",
            "snapshot_label",
            "project",
            "nature",
            "revenue_budget",
        )
        .withColumn("revenue_budget", parse_amount("revenue_budget"))
        .filter(col("revenue_budget") > 0)
    )
    percent_share = when(isnotnull("project"), col("percent_share")).alias(
        "percent_share"
    )
    return percent_of_group(
        cells_df, ["export_id", "project"], "revenue_budget"
    ).select(*cells_df.columns, percent_share)
