-- uses: daily_expense
SELECT * FROM daily_expense WHERE month(posted_at) = 6
