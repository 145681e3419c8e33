-- uses: budgeted_expense
SELECT * FROM budgeted_expense WHERE contains(lower(snapshot_label), '/jun')
