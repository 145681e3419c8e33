"""Version history of project plans within a year. A project has at most one version per snapshot."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    lower,
    month,
    row_number,
    sequence,
)

from fundtally.operators.joins import lookup
from fundtally.operators.projects import aggregate_project_plans


def build_plan_versions(plan_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return budget, revenue and coefficient per project and snapshot, numbered by date in ``version_no``.

    Facts are matched to snapshots with a case-insensitive join on the snapshot label.
    """
    label_key = lower("snapshot_label")
    totals_df = aggregate_project_plans(
        plan_df.withColumn("label_key", label_key), by=["label_key"]
    )
    versions_df = lookup(
        totals_df,
        snapshots_df.withColumn("label_key", label_key),
        ["label_key"],
        "inner",
    )
    version_window = Window.partitionBy("project").orderBy("taken_on", "snapshot_label")
    version_no = row_number().over(version_window).alias("version_no")
    return versions_df.select(
        "project",
        "snapshot_label",
        "taken_on",
        version_no,
        "revenue",
        "budget",
        "coefficient",
    )


def join_effective_plan(
    postings_df: DataFrame, versions_df: DataFrame, year: int
) -> DataFrame:
    """Add the ``snapshot_label`` and ``coefficient`` effective on each posting date in ``year``, or nulls if none.

    Versions are exploded by the months they cover to bin the range join. Each posting is then compared only with
    its month's versions (at most one per day), and a large project's postings spread over twelve join keys,
    which reduces skew.
    """
    next_version_date = lead("taken_on").over(
        Window.partitionBy("project").orderBy("version_no")
    )
    first_day = col("first_day")
    last_day = col("last_day")
    intervals_df = (
        versions_df.select(
            "project",
            "snapshot_label",
            "coefficient",
            greatest("taken_on", lit(date(year, 1, 1))).alias("first_day"),
            least(date_sub(next_version_date, 1), lit(date(year, 12, 31))).alias(
                "last_day"
            ),
        )
        .filter(first_day <= last_day)
        .withColumn("posted_in", explode(sequence(month(first_day), month(last_day))))
    )
    is_effective = col("posted_at").cast("date").between(first_day, last_day)
    binned_df = postings_df.withColumn("posted_in", month("posted_at"))
    return lookup(
        binned_df, intervals_df, ["project", "posted_in"], also=is_effective
    ).drop("posted_in", "first_day", "last_day")
