-- uses: center_spend_by_closing_month
SELECT * EXCLUDE (month_no) FROM center_spend_by_closing_month WHERE month_no = 6 AND cost_center IS NOT NULL
