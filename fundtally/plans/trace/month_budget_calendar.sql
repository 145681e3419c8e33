-- uses: facts_in_scope, month_labels
SELECT project, month_no, sum(expense_budget) AS expense_budget, month_label
FROM facts_in_scope JOIN month_labels ON year_month = 202500 + month_no
WHERE contains(lower(snapshot_label), '/jun') AND expense_budget IS NOT NULL
GROUP BY ALL
