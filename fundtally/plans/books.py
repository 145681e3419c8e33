"""Access to the source tables in a data directory, scoped to one period."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, year

from fundtally.operators import cube, hierarchy, projects, report
from fundtally.operators.filters import filter_snapshot, filter_snapshot_month
from fundtally.operators.ledger import spend_by_cost_center
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.scratch import resolve_output_path
from fundtally.sources.tables import cast_to_schema, read_table


class SnapshotNotFoundError(LookupError):
    """Raised when a job requires a plan snapshot and none exists for the requested period."""


@dataclass
class JobContext:
    """Provides lazy access to the source tables and intermediate DataFrames that jobs have in common.

    DataFrames in ``given`` override the corresponding tables in the data directory.
    """

    spark: SparkSession
    data_dir: str
    period: Period = DEFAULT_PERIOD
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return cast_to_schema(self.given[name], name)
        return read_table(self.spark, self.data_dir, name)

    def period_path(self, out_dir: str | None, name: str) -> str:
        """Return the period's partition path within an output dataset, so that a rerun overwrites only that period."""
        period = self.period
        partition = f"entity_id={period.entity}/fiscal_year={period.year}/closing_month={period.month}"
        return resolve_output_path(self.spark, out_dir, f"{name}/{partition}")

    @cached_property
    def facts(self) -> DataFrame:
        return self.table("budget_facts")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("ledger_entries")

    @cached_property
    def master(self) -> DataFrame:
        return self.table("cost_center_master")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("project_rules")

    @cached_property
    def overrides(self) -> DataFrame:
        return self.table("anchor_overrides")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Plan snapshots for the fiscal year, with their snapshot dates."""
        return (
            self.table("plan_snapshots")
            .filter(col("fiscal_year") == self.period.year)
            .drop("fiscal_year")
        )

    def _last_snapshot(self, timing: str) -> str:
        snapshot_month = year("taken_on") * 100 + F.month("taken_on")
        month = self.period.year * 100 + self.period.month
        candidates_df = self.snapshots.filter(
            {"in": snapshot_month == month, "before": snapshot_month < month}[timing]
        )
        if latest := candidates_df.orderBy(
            desc("taken_on"), desc("snapshot_label")
        ).first():
            return latest.snapshot_label
        raise SnapshotNotFoundError(
            f"No snapshot of the plan for {self.period.year} was taken {timing} month {self.period.month}"
        )

    @cached_property
    def plan_label(self) -> str:
        """Label of the period's reference snapshot, defaulting to the latest taken during the month."""
        return self.period.snapshot or self._last_snapshot("in")

    @cached_property
    def previous_plan_label(self) -> str:
        """Label of the previous snapshot, defaulting to the one in effect at the start of the month."""
        return self.period.previous_snapshot or self._last_snapshot("before")

    @cached_property
    def all_plans(self) -> DataFrame:
        """Budget facts for the fiscal year, across all entities."""
        return cube.filter_plan_year(self.facts, self.period.year)

    @cached_property
    def plan(self) -> DataFrame:
        """Budget facts for the entity and fiscal year, across all snapshots."""
        return cube.filter_plan_year(self.facts, self.period.year, self.period.entity)

    @cached_property
    def month_plan(self) -> DataFrame:
        """The plan filtered to snapshots whose label contains the month. The monthly close sums across them."""
        return filter_snapshot_month(self.plan, self.period.month)

    @cached_property
    def snapshot_plan(self) -> DataFrame:
        """The plan filtered to the period's reference snapshot."""
        return filter_snapshot(self.plan, self.plan_label)

    @cached_property
    def revenue(self) -> DataFrame:
        """Project funding revenue from the month's snapshots."""
        return report.get_funding_revenue(self.month_plan)

    @cached_property
    def centers(self) -> DataFrame:
        """Active cost centres with their unit, action and project."""
        return hierarchy.cost_centers(self.master)

    @cached_property
    def spend(self) -> DataFrame:
        """Monthly and year-to-date spend per cost centre."""
        return spend_by_cost_center(self.ledger, self.period.year, self.period.month)

    @cached_property
    def actions(self) -> DataFrame:
        """The month's budget per action and rule label."""
        return report.classify_actions(
            report.budget_by_action(self.month_plan), self.rules
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Report rows before spend and totals are added. Does not read the ledger."""
        return report.with_cost_centers(self.actions, self.centers)

    @cached_property
    def figures(self) -> DataFrame:
        """One row per budgeted project, with its rule label, plan amounts and spend."""
        return projects.build_project_figures(
            self.month_plan, self.master, self.spend, self.rules
        )

    @cached_property
    def stored_lines(self) -> DataFrame:
        """Report rows with spend, materialized on first access."""
        return report.build_report_lines(
            self.month_plan, self.centers, self.spend, self.rules
        )

    def unmasked_base(self, **options) -> DataFrame:
        """Return report rows with project totals on every row. ``options`` are passed to ``with_project_totals``."""
        return report.with_project_totals(
            self.stored_lines, self.revenue, self.rules, self.overrides, **options
        )

    def base(self, **options) -> DataFrame:
        """Return report rows with project totals on anchor rows only, as input to the funding rules."""
        return report.mask_project_totals(self.unmasked_base(**options))
