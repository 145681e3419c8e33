-- uses: month_labels, facts_in_scope, cost_centers
WITH planned AS (
    SELECT project, month_no, sum(if(year_month = 202500 + month_no, expense_planned, 0)) AS planned
    FROM facts_in_scope JOIN month_labels ON year_month // 100 = 2025
    WHERE lower(snapshot_label) = '30/jun' AND project IS NOT NULL AND expense_planned IS NOT NULL
    GROUP BY ALL
), booked AS (
    SELECT
        project, month(posted_at)::INT AS month_no,
        sum(amount) FILTER (year(posted_at) = 2025) AS this_year, sum(amount) FILTER (year(posted_at) = 2024)
            AS last_year
    FROM ledger_entries
    JOIN (SELECT DISTINCT project, cost_center FROM cost_centers) ON cost_center = right(account_code, 16)
    WHERE kind = 'DESPESA'
    GROUP BY ALL
)
SELECT
    project, month_no, planned, coalesce(this_year, 0) AS spent, coalesce(last_year, 0) AS spent_prior_year,
    sum(planned) OVER so_far AS planned_ytd,
    coalesce(sum(this_year) OVER so_far, 0) AS spent_ytd,
    spent_ytd - planned_ytd AS variance_ytd
FROM planned LEFT JOIN booked USING (project, month_no)
WINDOW so_far AS (PARTITION BY project ORDER BY month_no)
