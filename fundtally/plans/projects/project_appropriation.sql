-- uses: project_amounts_by_entity_and_month
SELECT * EXCLUDE (entity_id, month_no) FROM project_amounts_by_entity_and_month WHERE entity_id = 26 AND month_no = 6
