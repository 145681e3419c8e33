-- uses: plan_revision_history
SELECT
    project, month(taken_on)::INT AS month_no,
    count(*) OVER in_month AS n_snapshots,
    sum(budget) OVER in_month AS summed_budget,
    sum(revenue) OVER in_month AS summed_revenue,
    summed_revenue::DOUBLE / nullif(summed_budget, 0)::DOUBLE AS summed_coefficient,
    snapshot_label AS latest_label, budget AS latest_budget, revenue AS latest_revenue, coefficient
        AS latest_coefficient
FROM plan_revision_history
WHERE year(taken_on) = 2025
WINDOW in_month AS (PARTITION BY project, month(taken_on))
QUALIFY n_snapshots > 1 AND version_no = max(version_no) OVER in_month
