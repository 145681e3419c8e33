"""Budget versus actuals reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, month, when, year

from fundtally.functions.dates import explode_months
from fundtally.functions.money import or_zero, safe_ratio, total
from fundtally.operators import cube, ledger
from fundtally.operators.filters import filter_not_null
from fundtally.operators.hierarchy import get_cost_centers_by_owner
from fundtally.operators.joins import lookup
from fundtally.operators.projects import ACTION_KEY, aggregate_action_budgets
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext


def budget_execution(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each action's budget with its booked spend, and find the date the budget was first exceeded."""
    ctx = JobContext(spark, data_dir, period)
    action_keys = list(ACTION_KEY)
    centers_df = get_cost_centers_by_owner(ctx.master, *action_keys)
    daily_center_spend_df = (
        filter_not_null(ledger.get_expense_postings(ctx.ledger, period.year), "amount")
        .groupBy("cost_center", col("posted_at").cast("date").alias("day"))
        .agg(total("amount").alias("amount"))
    )
    daily_action_spend_df = (
        lookup(centers_df, daily_center_spend_df, ["cost_center"], "inner")
        .groupBy(*action_keys, "day")
        .agg(total("amount").alias("amount"))
    )
    # Pre-aggregation limits each window partition to one row per day of the year, regardless of posting volume.
    running_total = F.sum("amount").over(
        Window.partitionBy(*action_keys).orderBy("day")
    )
    budget, spent = col("budget"), or_zero("spent")
    exceeded_on = F.min(when(col("running") > budget, col("day")))
    return (
        aggregate_action_budgets(ctx.snapshot_plan)
        .join(
            daily_action_spend_df.withColumn("running", running_total),
            action_keys,
            "left",
        )
        .groupBy(*action_keys, "budget")
        .agg(total("amount").alias("spent"), exceeded_on.alias("exceeded_on"))
        .join(centers_df.groupBy(*action_keys).count(), action_keys, "left")
        .select(
            *action_keys,
            "budget",
            or_zero("count").alias("n_centers"),
            spent.alias("spent"),
            (budget - spent).alias("remaining"),
            safe_ratio(spent, budget).alias("execution_rate"),
            "exceeded_on",
        )
    )


def revenue_realization(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare budgeted and executed revenue per snapshot, project and source, including unbudgeted revenue."""
    measures = cube.REVENUE_MEASURES
    budgeted, executed = map(col, measures)
    presence = (
        when(executed == 0, "budget_only")
        .when(budgeted == 0, "executed_only")
        .otherwise("both")
    )
    return (
        cube.get_nonempty_cells(
            JobContext(spark, data_dir, period).plan, cube.REVENUE_GRAIN, measures
        )
        .withColumns({name: greatest(name, lit(0)) for name in measures})
        .filter((budgeted > 0) | (executed > 0))
        .withColumns(
            {
                "shortfall": budgeted - executed,
                "realization_rate": safe_ratio(executed, budgeted),
                "presence": presence,
            }
        )
    )


def plan_versus_spend_by_month(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare planned expense with spend per project, monthly and year to date, alongside prior-year spend."""
    ctx = JobContext(spark, data_dir, period)
    keys = ["project", "month_no"]
    years = {"spent": period.year, "spent_prior_year": period.year - 1}
    monthly_center_spend_df = (
        ledger.get_expense_postings(
            ledger.posted_in(ctx.ledger, period.year - 1, period.year)
        )
        .groupBy("cost_center", month("posted_at").alias("month_no"))
        .agg(
            *(
                total(when(year("posted_at") == years[name], col("amount"))).alias(name)
                for name in years
            )
        )
    )
    spend_df = (
        lookup(
            get_cost_centers_by_owner(ctx.master, "project"),
            monthly_center_spend_df,
            ["cost_center"],
            "inner",
        )
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in years))
    )
    plan_df = cube.with_month_no(
        filter_not_null(ctx.snapshot_plan, "project", "expense_planned")
    )
    monthly_plan_df = plan_df.groupBy(*keys).agg(
        total("expense_planned").alias("planned")
    )
    ytd_window = Window.partitionBy("project").orderBy("month_no")
    return (
        monthly_plan_df.select("project")
        .distinct()
        .withColumn("month_no", explode_months())
        .join(monthly_plan_df, keys, "left")
        .join(spend_df, keys, "left")
        .withColumns({name: or_zero(name) for name in ("planned", *years)})
        .withColumns(
            {
                f"{name}_ytd": F.sum(name).over(ytd_window)
                for name in ("planned", "spent")
            }
        )
        .withColumn("variance_ytd", col("spent_ytd") - col("planned_ytd"))
    )
