-- uses: report_lines_by_month
SELECT
    *,
    CASE WHEN anchor_unit IS NULL
        THEN row_number() OVER in_order = 1
        ELSE unit_name IS NOT DISTINCT FROM anchor_unit
    END AS is_anchor
FROM report_lines_by_month
WINDOW in_order AS (PARTITION BY month_no, project ORDER BY action_name, rule_label, cost_center, unit_name)
