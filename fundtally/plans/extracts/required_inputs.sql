-- uses: budgeted_revenue, executed_revenue, budgeted_expense, cost_centers, daily_expense
SELECT 'budgeted_revenue' AS dataset_name, count(*) > 0 AS ok FROM budgeted_revenue
UNION ALL SELECT 'executed_revenue', count(*) > 0 FROM executed_revenue
UNION ALL SELECT 'budgeted_expense', count(*) > 0 FROM budgeted_expense
UNION ALL SELECT 'cost_centers', count(*) > 0 FROM cost_centers
UNION ALL SELECT 'daily_expense', count(*) > 0 FROM daily_expense
