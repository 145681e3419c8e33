-- uses: calculated_rows
SELECT * EXCLUDE (revenue_national, revenue_grants, revenue_companies)
FROM calculated_rows
WHERE rule_label IN ('100% CSN', 'CI Único', '100% CSN Total')
