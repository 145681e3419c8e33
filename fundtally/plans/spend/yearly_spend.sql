-- uses: daily_expense
SELECT cost_center, coalesce(sum(amount), 0) AS spent FROM daily_expense GROUP BY ALL
