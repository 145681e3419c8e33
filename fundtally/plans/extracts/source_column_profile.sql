WITH cells AS (
    SELECT 'ledger_entries' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger_entries) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'budget_facts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM budget_facts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'cost_center_master', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cost_center_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'project_rules', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM project_rules) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    c.table_name, c.column_name,
    count(cells.column_name) AS n_rows,
    count(cells.column_name) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(strlen(cell)), 0)::BIGINT END AS text_bytes
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.column_name = c.column_name
WHERE c.table_name IN ('ledger_entries', 'budget_facts', 'cost_center_master', 'project_rules')
GROUP BY c.table_name, c.column_name, data_type
