-- uses: facts_in_scope
SELECT
    snapshot_label, project, year_month % 100 AS month_no,
    sum(expense_actual_csn) AS expense_actual_csn,
    sum(revenue_budget) AS revenue_budget,
    sum(expense_planned) AS expense_planned,
    sum(revenue_budget)::DOUBLE / nullif(sum(expense_planned), 0)::DOUBLE AS plan_ratio
FROM facts_in_scope
GROUP BY ALL
HAVING count(expense_actual_csn) + count(revenue_budget) + count(expense_planned) > 0
