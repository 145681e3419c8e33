-- uses: project_amounts_by_entity_and_month
SELECT a.entity_id, entity_name, a.* EXCLUDE (entity_id, month_no)
FROM project_amounts_by_entity_and_month a LEFT JOIN entities e ON e.entity_id = a.entity_id
WHERE month_no = 6
