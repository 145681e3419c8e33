-- uses: report_lines_by_month
SELECT
    *,
    row_number() OVER (
        PARTITION BY month_no, project
        ORDER BY coalesce(unit_name = anchor_unit, false) DESC, action_name, rule_label, cost_center, unit_name
    ) = 1 AS is_anchor
FROM report_lines_by_month
