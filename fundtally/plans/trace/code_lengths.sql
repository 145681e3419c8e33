SELECT company_id, active, length(rtrim(code, ' '))::INT AS code_length, count(*) AS n_rows
FROM cost_center_master
GROUP BY ALL
