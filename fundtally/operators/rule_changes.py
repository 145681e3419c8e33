"""Apply changes from submitted rule files. ``lines`` holds their accepted lines; a null label deletes the rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from fundtally.operators.ordered import OrderedGroups


def _latest_rule_label(*order_cols: str) -> Column:
    return F.max(struct(*order_cols, "rule_label"))["rule_label"].alias("rule_label")


def get_latest_rule_labels(lines: DataFrame) -> DataFrame:
    """Return the latest submitted ``rule_label`` for each project."""
    return lines.groupBy("project").agg(
        _latest_rule_label("received_at", "file_id", "line_no")
    )


def upsert_rules(rules: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert ``decisions`` into ``rules``, both unique by project, recording ``previous_label`` and ``outcome``."""
    previous_label = col("previous_label")
    label = col("rule_label")
    outcome = (
        when(previous_label.isNull(), "inserted")
        .when(label != previous_label, "updated")
        .otherwise("kept")
    )
    return (
        decisions.select("project", "rule_label", lit(True).alias("decided"))
        .join(rules.select("project", label.alias("previous_label")), "project", "full")
        .withColumn("rule_label", when(col("decided"), label).otherwise(previous_label))
        .filter(label.isNotNull())
        .select("project", "rule_label", "previous_label", outcome.alias("outcome"))
    )


def build_rule_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one numbered version per period in which a project's label was unchanged."""
    submissions = lines.groupBy("project", col("received_at").alias("valid_from")).agg(
        _latest_rule_label("file_id", "line_no")
    )
    changes = (
        OrderedGroups.by_ranges(submissions, ["project"], ["valid_from"])
        .with_previous_row("rule_label")
        .filter(
            isnull("previous")
            | ~col("previous.rule_label").eqNullSafe(col("rule_label"))
        )
        .select(*submissions.columns, lit(1).alias("one"))
    )
    versions = OrderedGroups.by_ranges(
        changes, ["project"], ["valid_from"]
    ).with_running_totals(version_no="one")
    end_times = versions.select("project", col("version_no") - 1, "valid_from").toDF(
        "project", "version_no", "valid_to"
    )
    return versions.join(end_times, ["project", "version_no"], "left").select(
        "project", col("version_no").cast("int"), "rule_label", "valid_from", "valid_to"
    )
