-- uses: calculated_rows_by_month
SELECT * EXCLUDE (month_no, unmasked_revenue, unmasked_budget) FROM calculated_rows_by_month WHERE month_no = 6
