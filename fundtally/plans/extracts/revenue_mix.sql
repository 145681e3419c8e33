-- uses: cell_set_rename
WITH numbers AS (
    SELECT row_id, export_id, snapshot_label, project, nature,
        try_cast(revenue_budget AS DECIMAL(18, 2)) AS revenue_budget
    FROM cell_set_rename c
    WHERE contains(lower(snapshot_label), '/jun') AND regexp_full_match(c.revenue_budget, '[0-9]{1,16}(\.[0-9]{1,2})?')
)
SELECT
    *,
    CASE WHEN project IS NOT NULL
        THEN 100 * (revenue_budget::DOUBLE / (sum(revenue_budget) OVER (PARTITION BY export_id, project))::DOUBLE)
    END AS percent_share
FROM numbers
WHERE revenue_budget > 0
