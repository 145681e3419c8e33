-- uses: executed_revenue
SELECT * FROM executed_revenue WHERE contains(lower(snapshot_label), '/jun')
