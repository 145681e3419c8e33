-- uses: budgeted_expense
SELECT e.*, coalesce(rule_label, 'Outra Regra') AS rule_label
FROM budgeted_expense e LEFT JOIN project_rules r ON r.project = e.project
