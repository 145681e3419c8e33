-- uses: month_labels, daily_expense
SELECT
    month_no, cost_center,
    coalesce(sum(amount) FILTER (month(posted_at) = month_no), 0) AS spent_month,
    coalesce(sum(amount), 0) AS spent_ytd
FROM daily_expense JOIN month_labels ON month(posted_at) <= month_no
GROUP BY ALL
