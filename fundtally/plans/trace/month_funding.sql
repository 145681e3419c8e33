-- uses: budgeted_revenue
SELECT * FROM budgeted_revenue
WHERE contains(lower(snapshot_label), '/jun') AND project IS NOT NULL AND nature IS NOT NULL
