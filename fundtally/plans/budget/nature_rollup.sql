WITH RECURSIVE above(own_code, code) AS (
    SELECT nature_code, nature_code FROM budget_natures
    UNION
    SELECT own_code, parent_code FROM above JOIN budget_natures ON nature_code = code
)
SELECT
    entity_id, n.nature_code, caption, count(*) AS n_facts,
    coalesce(sum(revenue_budget), 0) AS revenue_budget,
    coalesce(sum(expense_budget), 0) AS expense_budget
FROM budget_facts f
JOIN above ON own_code = f.nature_code
JOIN budget_natures n ON n.nature_code = code
WHERE entity_id IS NOT NULL AND year_month BETWEEN 202501 AND 202512 AND lower(snapshot_label) = '30/jun'
GROUP BY ALL
