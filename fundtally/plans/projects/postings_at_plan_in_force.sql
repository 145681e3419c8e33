-- uses: expense_postings, cost_centers, plan_revision_history
WITH owned AS (
    SELECT DISTINCT entry_id, project, amount, posted_at
    FROM expense_postings JOIN cost_centers ON cost_center = right(account_code, 16)
    WHERE amount IS NOT NULL AND project IS NOT NULL
)
SELECT entry_id, o.project, amount, snapshot_label, coefficient, amount::DOUBLE * coefficient AS funded_amount
FROM owned o LEFT JOIN plan_revision_history h ON h.project = o.project AND taken_on <= posted_at::DATE
QUALIFY row_number() OVER (PARTITION BY entry_id, o.project ORDER BY version_no DESC) = 1
