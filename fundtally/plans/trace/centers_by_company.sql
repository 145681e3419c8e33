-- uses: live_centers, ancestor_codes
SELECT l.company_id, l.code, l.caption, p.caption AS project, a.code AS cost_center_l2, a.caption AS action_name
FROM live_centers l
JOIN ancestor_codes c ON c.company_id = l.company_id AND c.code = l.code
LEFT JOIN cost_center_master p ON p.company_id = l.company_id AND p.code = c.project_code
LEFT JOIN cost_center_master a ON a.company_id = l.company_id AND a.code = c.action_code
