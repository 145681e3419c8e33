-- uses: month_labels, budgeted_revenue, executed_revenue, budgeted_expense, cost_centers, daily_expense
WITH counts AS (
    SELECT
        month_no,
        (SELECT count(*) FROM budgeted_revenue WHERE contains(lower(snapshot_label), mark)) AS budgeted_revenue,
        (SELECT count(*) FROM executed_revenue WHERE contains(lower(snapshot_label), mark)) AS executed_revenue,
        (SELECT count(*) FROM budgeted_expense WHERE contains(lower(snapshot_label), mark)) AS budgeted_expense,
        (SELECT count(*) FROM daily_expense WHERE month(posted_at) = month_no) AS daily_expense,
        (SELECT count(*) FROM cost_centers) AS cost_centers
    FROM month_labels
)
SELECT *, n_rows > 0 AS ok, min(n_rows) OVER (PARTITION BY month_no) > 0 AS month_ready
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (month_no)) INTO NAME dataset_name VALUE n_rows)
