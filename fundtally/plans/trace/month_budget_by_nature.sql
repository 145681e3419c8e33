-- uses: facts_in_scope
SELECT project, action_name, nature, sum(expense_budget) AS expense_budget, sum(expense_planned) AS expense_planned
FROM facts_in_scope
WHERE contains(lower(snapshot_label), '/jun')
GROUP BY ALL
HAVING count(expense_budget) + count(expense_planned) > 0
