-- uses: cell_set_rename
SELECT
    26 AS entity_id, 202501 AS year_month, snapshot_label, project, action_name, nature_code, nature,
    if(nature IS NOT NULL AND revenue_budget > 0, revenue_budget, NULL) AS revenue_budget,
    if(action_name IS NOT NULL, expense_budget, NULL) AS expense_budget
FROM (
    SELECT
        snapshot_label, project, action_name, nature_code, nature,
        try_cast(regexp_extract(COLUMNS('_budget'), '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2))
    FROM cell_set_rename
)
