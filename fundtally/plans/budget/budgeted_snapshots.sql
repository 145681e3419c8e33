-- uses: month_labels, budgeted_expense
SELECT
    snapshot_label, taken_on,
    (SELECT min(month_no) FROM month_labels WHERE contains(lower(snapshot_label), mark)) AS month_no,
    n_projects, expense_budget
FROM plan_snapshots
JOIN (
    SELECT snapshot_label, count(DISTINCT project) AS n_projects, sum(expense_budget) AS expense_budget
    FROM budgeted_expense GROUP BY ALL
) USING (snapshot_label)
WHERE fiscal_year = 2025
