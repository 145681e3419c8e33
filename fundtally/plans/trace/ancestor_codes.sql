SELECT
    company_id, code,
    string_split(code, '.')[1] AS project_code,
    array_to_string(string_split(code, '.')[1:2], '.') AS action_code
FROM cost_center_master
