-- uses: budgeted_revenue, budgeted_expense
SELECT * FROM budgeted_revenue UNION ALL BY NAME SELECT * FROM budgeted_expense
