-- uses: budgeted_expense
SELECT * FROM budgeted_expense WHERE project IN (SELECT project FROM watched_projects)
