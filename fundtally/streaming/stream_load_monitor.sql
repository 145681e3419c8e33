WITH windowed AS (
    SELECT
        posted_at, amount,
        date_trunc('week', loaded_at)::TIMESTAMP - to_days(unnest([0, 7, 14, 21])) AS window_start,
        loaded_at >= date_trunc('month', posted_at) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS is_late
    FROM ledger_entries
)
SELECT
    window_start, window_start + INTERVAL 28 DAY AS window_end, count(*) AS n_rows,
    count(*) - count(posted_at) AS n_undated, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(amount) FILTER (is_late), 0) AS late_amount
FROM windowed
GROUP BY window_start
