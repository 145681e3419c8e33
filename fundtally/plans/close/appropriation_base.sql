-- uses: calculated_rows
SELECT * EXCLUDE (revenue_national, revenue_grants, revenue_companies, appropriated_month, appropriated_ytd)
FROM calculated_rows
