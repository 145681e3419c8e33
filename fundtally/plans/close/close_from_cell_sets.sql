-- uses: appropriation_report
-- swaps: budget_facts = cell_set_facts
SELECT * FROM appropriation_report
