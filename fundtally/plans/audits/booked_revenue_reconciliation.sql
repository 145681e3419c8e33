-- uses: cost_centers, executed_revenue
WITH ledger AS (
    SELECT
        (SELECT min(project) FROM cost_centers WHERE cost_center = right(account_code, 16)) AS project,
        nullif(left(account_code, -17), '') AS nature_code, sum(amount) AS booked, count(*) AS n_entries
    FROM (SELECT DISTINCT * FROM ledger_entries)
    WHERE kind = 'RECEITA' AND amount IS NOT NULL AND year(posted_at) = 2025 AND month(posted_at) <= 6
    GROUP BY 1, 2
), plan AS (
    SELECT project, nature_code, sum(revenue_actual) AS executed
    FROM executed_revenue
    WHERE lower(snapshot_label) = (
        SELECT lower(snapshot_label) FROM plan_snapshots
        WHERE fiscal_year = 2025 AND year(taken_on) = 2025 AND month(taken_on) = 6
        ORDER BY taken_on DESC, snapshot_label DESC LIMIT 1
    )
    GROUP BY ALL
)
SELECT
    coalesce(l.project, p.project) AS project, coalesce(l.nature_code, p.nature_code) AS nature_code,
    coalesce(l.booked, 0) AS booked, coalesce(n_entries, 0) AS n_entries, coalesce(p.executed, 0) AS executed,
    coalesce(l.booked, 0) - coalesce(p.executed, 0) AS difference,
    CASE
        WHEN p.executed IS NULL THEN 'ledger_only'
        WHEN l.booked IS NULL THEN 'cube_only'
        WHEN l.booked = p.executed THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM ledger l FULL JOIN plan p
    ON l.project IS NOT DISTINCT FROM p.project AND l.nature_code IS NOT DISTINCT FROM p.nature_code
