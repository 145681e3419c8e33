SELECT
    f.entity_id, e.entity_name, e.zone_name, f.year_month, f.snapshot_label, s.taken_on,
    f.project, f.action_name, f.nature_code, f.nature, parent.caption AS nature_group,
    f.revenue_budget, f.revenue_actual, f.expense_budget, f.expense_planned, f.expense_actual_csn
FROM budget_facts f
LEFT JOIN entities e ON e.entity_id = f.entity_id
LEFT JOIN plan_snapshots s ON s.snapshot_label = f.snapshot_label AND s.fiscal_year = f.year_month // 100
LEFT JOIN budget_natures n ON n.nature_code = f.nature_code
LEFT JOIN budget_natures parent ON parent.nature_code = n.parent_code
