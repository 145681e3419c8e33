-- uses: rules_csv_read
WITH listed AS (
    SELECT project, min(rule_label) AS previous_label FROM project_rules WHERE project IS NOT NULL GROUP BY ALL
), submitted AS (
    SELECT * FROM rules_csv_read WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY project ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
), merged AS (
    SELECT project, if(status IS NULL, previous_label, rule_label) AS rule_label, previous_label
    FROM listed FULL JOIN submitted USING (project)
)
SELECT
    *,
    CASE
        WHEN previous_label IS NULL THEN 'inserted'
        WHEN rule_label <> previous_label THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM merged
WHERE rule_label IS NOT NULL
