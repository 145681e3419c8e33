-- uses: calculated_rows
SELECT
    project, action_name, rule_label, cost_center, unit_name, is_anchor,
    if(is_agreement, project_spent_month::DOUBLE * 0.8, appropriated_month) AS appropriated_month,
    if(is_agreement, project_spent_ytd::DOUBLE * 0.8, appropriated_ytd) AS appropriated_ytd,
    if(is_agreement, project_spent_ytd::DOUBLE * 0.2, NULL) AS unfunded_ytd
FROM (SELECT *, rule_label IN ('CCTF', '100% CONV') AS is_agreement FROM calculated_rows)
