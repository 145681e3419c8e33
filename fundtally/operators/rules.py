"""Assign funding rules to projects and calculate the revenue recognised under each rule."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fundtally.functions.money import TOTAL_TYPE, rounded_ratio
from fundtally.operators.filters import filter_not_null
from fundtally.operators.joins import lookup
from fundtally.operators.sets import union_by_name

# Labels used in the rules table, and the default label for projects missing from it.
PROPORTIONAL_LABELS = ("100% CSN", "CI Único")
FULL_LABELS = ("100% CSN Total",)
PASSTHROUGH_LABELS = ("CCTF", "100% CONV", "100% EB")
DEFAULT_LABEL = "Outra Regra"

KNOWN_LABELS = PROPORTIONAL_LABELS + FULL_LABELS + PASSTHROUGH_LABELS
AMOUNTS = ("appropriated_month", "appropriated_ytd")


def add_rule_labels(
    df: DataFrame, rules_df: DataFrame, default_label: str = DEFAULT_LABEL
) -> DataFrame:
    """Add ``rule_label`` by joining on exact project name. Rows fan out if a project has multiple rule rows."""
    return lookup(df, rules_df, ["project"]).withColumn(
        "rule_label", coalesce("rule_label", lit(default_label))
    )


def deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules by project, keeping the lexicographically smallest label."""
    valid_rules_df = filter_not_null(rules_df, "project", "rule_label")
    return valid_rules_df.groupBy("project").agg(
        F.min("rule_label").alias("rule_label")
    )


def count_rule_occurrences(rules_df: DataFrame) -> DataFrame:
    """Count rule rows per project and label, returning the count as ``listings``."""
    label = coalesce("rule_label", lit(DEFAULT_LABEL)).alias("rule_label")
    return (
        filter_not_null(rules_df, "project")
        .groupBy("project", label)
        .agg(count("*").alias("listings"))
    )


@dataclass(frozen=True)
class Figures:
    """Column name mapping for project measures, so that formulas can be reused across schemas.

    With ``in_cents``, amounts are decimals rounded from their exact value. Otherwise they are unrounded doubles.
    """

    spent_month: str = "spent_month"
    spent_ytd: str = "spent_ytd"
    revenue: str = "revenue"
    budget: str = "budget"
    coefficient: str = "coefficient"
    in_cents: bool = False

    def rounded(self) -> "Figures":
        """Return a copy that rounds amounts to cents."""
        return replace(self, in_cents=True)

    def funded(self, spend_col: str) -> Column:
        """Return the revenue-funded portion of ``spend_col``: spend * revenue / budget."""
        if self.in_cents:
            return rounded_ratio(col(spend_col) * col(self.revenue), self.budget)
        return col(spend_col).cast("double") * col(self.coefficient)


Formula = Callable[[Figures], tuple[Column, Column]]
TableRule = Callable[[DataFrame], DataFrame]


def proportional(figures: Figures) -> tuple[Column, Column]:
    """Recognise monthly and year-to-date revenue in proportion to spend."""
    return figures.funded(figures.spent_month), figures.funded(figures.spent_ytd)


def full(figures: Figures) -> tuple[Column, Column]:
    """Recognise all budgeted revenue in the year-to-date amount, with a monthly amount of zero."""
    return lit(0), col(figures.revenue)


@dataclass(frozen=True)
class RuleBook:
    """Registry of calculation rules by label. Rows with an unregistered label pass through with null amounts.

    A formula returns monthly and year-to-date column expressions; all formulas are evaluated in a single pass.
    A table rule receives all rows with its label, across projects, and may add extra columns.
    """

    formulas: Mapping[str, Formula] = field(default_factory=dict)
    table_rules: Mapping[str, TableRule] = field(default_factory=dict)

    @property
    def labels(self) -> list[str]:
        """Labels with a registered formula or table rule."""
        return [*self.formulas, *self.table_rules]

    def without(self, *labels: str) -> "RuleBook":
        """Return a copy without rules for ``labels``, so that their rows pass through."""
        return RuleBook(
            {
                label: rule
                for label, rule in self.formulas.items()
                if label not in labels
            },
            {
                label: rule
                for label, rule in self.table_rules.items()
                if label not in labels
            },
        )

    def with_formula(self, formula: Formula, *labels: str) -> "RuleBook":
        """Return a copy with a formula registered for ``labels``, replacing their existing rules."""
        other_rules = self.without(*labels)
        return replace(
            other_rules,
            formulas={**other_rules.formulas, **dict.fromkeys(labels, formula)},
        )

    def with_table_rule(self, rule: TableRule, *labels: str) -> "RuleBook":
        """Return a copy with a table rule registered for each of ``labels``, replacing their existing rules."""
        other_rules = self.without(*labels)
        return replace(
            other_rules,
            table_rules={**other_rules.table_rules, **dict.fromkeys(labels, rule)},
        )

    def amounts(
        self, figures: Figures = Figures(), label: str = "rule_label"
    ) -> tuple[Column, Column]:
        """Build monthly and year-to-date amount expressions, selecting the formula by the ``label`` column."""
        amount_type = TOTAL_TYPE if figures.in_cents else "double"
        month_expr = ytd_expr = lit(None).cast(amount_type)
        for formula in dict.fromkeys(self.formulas.values()):
            matches_label = col(label).isin(
                [name for name, rule in self.formulas.items() if rule == formula]
            )
            month_amount, ytd_amount = formula(figures)
            month_expr = when(matches_label, month_amount.cast(amount_type)).otherwise(
                month_expr
            )
            ytd_expr = when(matches_label, ytd_amount.cast(amount_type)).otherwise(
                ytd_expr
            )
        return month_expr, ytd_expr

    def apply(self, df: DataFrame, figures: Figures = Figures()) -> DataFrame:
        """Add ``appropriated_month``, ``appropriated_ytd`` and any columns produced by the table rules."""
        df = df.withColumns(dict(zip(AMOUNTS, self.amounts(figures))))
        if not self.table_rules:
            return df
        label = col("rule_label")
        remaining_df = df.filter(label.isNull() | ~label.isin(*self.table_rules))
        return union_by_name(
            [
                remaining_df,
                *(
                    rule(df.filter(label == name))
                    for name, rule in self.table_rules.items()
                ),
            ]
        )


STANDARD_RULES = (
    RuleBook()
    .with_formula(proportional, *PROPORTIONAL_LABELS)
    .with_formula(full, *FULL_LABELS)
)
