-- An action is full if the factor that would just fill it hands out no more than the pot.
-- uses: budget_execution, budgeted_revenue
WITH actions AS (
    SELECT project, action_name, budget, spent FROM budget_execution WHERE budget > 0 AND spent > 0
), pots AS (
    SELECT project, sum(revenue_budget) AS revenue
    FROM budgeted_revenue WHERE nature IS NOT NULL AND lower(snapshot_label) = '30/jun' GROUP BY ALL
), marked AS (
    SELECT
        a.*, coalesce(revenue, 0) AS pot,
        (
            SELECT sum(least(o.budget::DOUBLE, o.spent::DOUBLE * a.budget::DOUBLE / a.spent::DOUBLE))
            FROM actions o WHERE o.project = a.project
        ) <= coalesce(revenue, 0) AS is_full
    FROM actions a LEFT JOIN pots USING (project)
)
SELECT
    project, action_name, budget, spent,
    if(
        is_full, budget::DOUBLE,
        spent::DOUBLE * (pot - sum(if(is_full, budget, 0)) OVER of_project)::DOUBLE
            / nullif(sum(if(is_full, 0, spent)) OVER of_project, 0)::DOUBLE
    ) AS allocated
FROM marked
WINDOW of_project AS (PARTITION BY project)
