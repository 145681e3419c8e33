WITH lines AS (
    SELECT
        lower(snapshot_label) AS label_key, struct_pack(entity_id, project, action_name, nature_code) AS line,
        sum(revenue_budget) AS revenue, sum(expense_budget) AS expense
    FROM budget_facts WHERE year_month BETWEEN 202501 AND 202512 GROUP BY ALL
)
SELECT
    unnest(coalesce(o.line, n.line)),
    CASE WHEN o.label_key IS NULL THEN 'added' WHEN n.label_key IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    o.revenue AS old_revenue, n.revenue AS new_revenue, o.expense AS old_expense, n.expense AS new_expense
FROM (SELECT * FROM lines WHERE label_key = '31/mai') o
FULL JOIN (SELECT * FROM lines WHERE label_key = '30/jun') n ON o.line IS NOT DISTINCT FROM n.line
WHERE outcome <> 'changed' OR o.revenue IS DISTINCT FROM n.revenue OR o.expense IS DISTINCT FROM n.expense
