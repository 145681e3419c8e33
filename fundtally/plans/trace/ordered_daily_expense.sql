-- uses: daily_expense
SELECT * FROM daily_expense ORDER BY posted_at, cost_center DESC NULLS LAST
