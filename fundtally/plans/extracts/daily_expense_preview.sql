-- uses: daily_expense
SELECT (row_number() OVER (ORDER BY posted_at, cost_center DESC NULLS LAST))::INT AS row_no, *
FROM daily_expense
QUALIFY row_no <= 5
