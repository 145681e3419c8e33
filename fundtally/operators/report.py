"""Build the monthly report, with one row per project, action, rule and cost centre.

The report does not deduplicate its sources. A project that appears twice in the rule list has its budget and revenue
counted twice, and a cost centre with two captions has its spend counted twice. See ``projects`` for the same
amounts without double counting.

``plan`` always holds the facts from the closing month's snapshots. Functions given ``months`` process several closes
at once in wide format: each measure has one column per month, named by ``month_column_name``, so the name columns
are shuffled and joined only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fundtally.functions.columns import month_column_name, quoted
from fundtally.functions.money import (
    TOTAL_TYPE,
    or_zero,
    rounded_ratio,
    safe_ratio,
    total,
)
from fundtally.operators import cube
from fundtally.operators.anchors import (
    find_anchors,
    flag_anchor_rows,
    mask_repeated_totals,
)
from fundtally.operators.filters import filter_not_null
from fundtally.operators.formatting import format_report_columns
from fundtally.operators.joins import skew_safe_left_join, lookup
from fundtally.operators.pivot import MAIN_SOURCES, pivot_revenue
from fundtally.operators.rules import (
    AMOUNTS,
    DEFAULT_LABEL,
    Figures,
    RuleBook,
    add_rule_labels,
    count_rule_occurrences,
)
from fundtally.scratch import materialize

ROW_KEY = ("project", "action_name", "rule_label", "cost_center", "unit_name")
BASE_COLUMNS = (
    "project",
    "action_name",
    "rule_label",
    "expense_budget",
    "snapshot_label",
    "project_budget",
    "cost_center",
    "cost_center_l2",
    "unit_name",
    "project_revenue",
    "coefficient",
    "spent_month",
    "spent_ytd",
    "project_spent_month",
    "project_spent_ytd",
    "is_anchor",
)
MASKED_COLUMNS = (
    "project_budget",
    "project_revenue",
    "project_spent_month",
    "project_spent_ytd",
    *MAIN_SOURCES,
)
ROUNDED_COEFFICIENT = "rounded_coefficient"
# Reserved intermediate column names. Pivoted revenue nature columns must not collide with these.
WORKING_COLUMNS = ("listings", "anchor_row", "anchor_unit", ROUNDED_COEFFICIENT, "rule")
FORMATTED_COLUMNS = (
    *ROW_KEY,
    *(
        "expense_budget",
        "project_budget",
        *MAIN_SOURCES,
        "project_revenue",
        "coefficient",
    ),
    *("spent_month", "spent_ytd", "project_spent_month", "project_spent_ytd", *AMOUNTS),
)
REPORT_FIGURES = Figures(
    "project_spent_month", "project_spent_ytd", "project_revenue", "project_budget"
)
_SPEND_COLUMNS = ("spent_month", "spent_ytd")


def _figure_column_names(measures: Sequence[str], months: Sequence[int]) -> list[str]:
    return (
        [month_column_name(name, month) for month in months for name in measures]
        if months
        else list(measures)
    )


def get_funding_revenue(plan: DataFrame) -> DataFrame:
    """Return the positive budgeted revenue cells that have a non-null project and nature."""
    return cube.budgeted_revenue(filter_not_null(plan, "project", "nature"))


def budget_by_action(plan: DataFrame, months: Sequence[int] = ()) -> DataFrame:
    """Sum each action's ``expense_budget`` across all input snapshots, keeping the minimum ``snapshot_label``.

    If ``months`` is given, ``plan`` must contain cube cells with their closing month in ``month_no``.
    """
    action_keys = ("project", "action_name")
    budgeted = filter_not_null(plan, *action_keys, "expense_budget")
    aggs = total("expense_budget").alias("expense_budget"), F.min(
        "snapshot_label"
    ).alias("snapshot_label")
    if not months:
        return budgeted.groupBy(*action_keys).agg(*aggs)
    # Shuffle before pivoting: an action has few cells, and they are much narrower than the pivot's partial aggregates.
    return (
        budgeted.repartition(*action_keys)
        .groupBy(*action_keys)
        .pivot("month_no", list(months))
        .agg(*aggs)
    )


def _scale_by_listing_count(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Multiply amounts by the project's number of rule list entries, giving the same totals as duplicating rows."""
    multiplier = coalesce("listings", lit(1))
    return df.withColumns(
        {name: (quoted(name) * multiplier).cast(TOTAL_TYPE) for name in amount_cols}
    ).drop("listings")


def classify_actions(
    actions: DataFrame, rules: DataFrame, months: Sequence[int] = ()
) -> DataFrame:
    """Return one row per action and project rule label, counting the budget once per rule list entry."""
    return _scale_by_listing_count(
        add_rule_labels(actions, count_rule_occurrences(rules)),
        _figure_column_names(["expense_budget"], months),
    )


def aggregate_project_revenues(
    revenue: DataFrame, rules: DataFrame, sources: Mapping[str, str] = MAIN_SOURCES
) -> DataFrame:
    """Sum each project's revenue by source and in total (``project_revenue``), counted once per rule list entry."""
    rule_counts = rules.groupBy("project").agg(count("*").alias("listings"))
    revenues = pivot_revenue(revenue, sources, "project_revenue")
    return _scale_by_listing_count(
        revenues.join(rule_counts, "project", "left"), [*sources, "project_revenue"]
    )


def with_cost_centers(actions: DataFrame, centers: DataFrame) -> DataFrame:
    """Left-join actions to their cost centres. An unmatched action keeps one row with null cost centre columns."""
    return skew_safe_left_join(actions, centers, ["project", "action_name"])


def with_spend(
    lines: DataFrame, spend: DataFrame, months: Sequence[int] = ()
) -> DataFrame:
    """Add the cost centre's ``spent_month`` and ``spent_ytd``, defaulting to 0."""
    amount_cols = _figure_column_names(_SPEND_COLUMNS, months)
    joined = lookup(lines, spend.select("cost_center", *amount_cols), ["cost_center"])
    return joined.withColumns({name: or_zero(name) for name in amount_cols})


def build_report_lines(
    plan: DataFrame,
    centers: DataFrame,
    spend: DataFrame,
    rules: DataFrame,
    months: Sequence[int] = (),
) -> DataFrame:
    """Build the report lines with their budget and spend, materialized for reuse by the project totals."""
    actions = classify_actions(budget_by_action(plan, months), rules, months)
    lines = with_spend(with_cost_centers(actions, centers), spend, months)
    if months:
        # Co-locate each project's rows so partial aggregation shrinks each month's totals before the shuffle.
        # Rebalancing splits large projects across partitions.
        lines = lines.hint("rebalance", "project").sortWithinPartitions(*ROW_KEY)
    return materialize(lines)


def select_month_lines(lines: DataFrame, month: int) -> DataFrame:
    """Select one month's budgeted actions and measures from multi-month ``build_report_lines`` output."""
    measures = (
        col(month_column_name(name, month)).alias(name)
        for name in ("expense_budget", "snapshot_label", *_SPEND_COLUMNS)
    )
    return filter_not_null(
        lines.select(*ROW_KEY, "cost_center_l2", *measures), "expense_budget"
    )


def with_project_totals(
    lines: DataFrame,
    revenue: DataFrame,
    rules: DataFrame,
    overrides: DataFrame,
    sources: Mapping[str, str] = MAIN_SOURCES,
    single_anchor: bool = False,
) -> DataFrame:
    """Add project budget, revenue, spend, coefficient and ``is_anchor`` to the output of ``build_report_lines``.

    These are first aggregated to one row per project, so the lines are joined only once.
    """
    spend_aggs = {
        f"project_{name}": total(name) for name in ("spent_month", "spent_ytd")
    }
    # An action's budget repeats on each of its cost centres, so take the max to count it once.
    anchors = find_anchors(
        lines,
        overrides,
        single_anchor,
        project_budget=F.max("expense_budget"),
        **spend_aggs,
    )
    return (
        flag_anchor_rows(
            lines,
            anchors.join(
                aggregate_project_revenues(revenue, rules, sources), "project", "left"
            ),
        )
        .withColumn("coefficient", safe_ratio("project_revenue", "project_budget"))
        .select(*BASE_COLUMNS, *map(quoted, sources))
    )


def mask_project_totals(df: DataFrame) -> DataFrame:
    """Mask the project totals and main funding sources on non-anchor rows."""
    return mask_repeated_totals(df, MASKED_COLUMNS)


def calculate_report(
    unmasked: DataFrame, rules: RuleBook, to_format: bool = False
) -> DataFrame:
    """Mask the project totals and apply the rules.

    If ``to_format`` is set, ``ROUNDED_COEFFICIENT`` is added before its numerator and denominator are masked.
    """
    if to_format:
        unmasked = unmasked.withColumn(
            ROUNDED_COEFFICIENT, rounded_ratio("project_revenue", "project_budget")
        )
    return rules.apply(mask_project_totals(unmasked), REPORT_FIGURES)


def format_report(report: DataFrame, rules: RuleBook) -> DataFrame:
    """Format the output of ``calculate_report`` for finance staff, with every number in the money format.

    Formula results are rounded from their exact values, since a double can round the wrong way at a half cent.
    Table rule amounts are rounded from the values the rule returned.
    """
    exact_values = {
        **dict(zip(AMOUNTS, rules.amounts(REPORT_FIGURES.rounded()))),
        "coefficient": col(ROUNDED_COEFFICIENT),
    }
    rounded_values = {
        name: coalesce(value, col(name).cast(TOTAL_TYPE))
        for name, value in exact_values.items()
    }
    return format_report_columns(
        report.withColumns(rounded_values).select(*FORMATTED_COLUMNS)
    )


def filter_reportable(df: DataFrame) -> DataFrame:
    """Drop unclassified rows and rows whose year-to-date amount is 0. Null amounts are kept."""
    return df.filter(
        (col("rule_label") != DEFAULT_LABEL) & ~col("appropriated_ytd").eqNullSafe(0)
    )
