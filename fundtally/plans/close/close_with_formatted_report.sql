-- uses: formatted_report_export
-- swaps: project_rules = updated_rules
-- swaps: anchored_lines = singly_anchored_lines
SELECT * EXCLUDE (is_agreement, shares) REPLACE (
    if(is_agreement, shares[1], appropriated_month) AS appropriated_month,
    if(is_agreement, shares[2], appropriated_ytd) AS appropriated_ytd
)
FROM (
    SELECT
        *,
        rule_label IN ('CCTF', '100% CONV') AS is_agreement,
        [
            format('{:,.2f}', round(replace(spent, ',', '')::DECIMAL(30, 2) * 0.8, 2)::DOUBLE)
            FOR spent IN [project_spent_month, project_spent_ytd]
        ] AS shares
    FROM formatted_report_export
)
WHERE NOT (is_agreement AND project_spent_ytd = '0.00')
