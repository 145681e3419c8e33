-- uses: facts_in_scope
SELECT * FROM budget_natures
WHERE nature_code IN (SELECT nature_code FROM facts_in_scope WHERE expense_budget IS NOT NULL)
