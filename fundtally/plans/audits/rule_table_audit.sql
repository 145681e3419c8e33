WITH mentions AS (
    SELECT DISTINCT project, false AS is_rule, NULL AS rule_label
    FROM budget_facts WHERE year_month BETWEEN 202501 AND 202512
    UNION ALL
    SELECT project, true, rule_label FROM project_rules
)
SELECT
    project, bool_or(NOT is_rule) AS in_plan, count(*) FILTER (is_rule) AS n_rule_rows,
    list_sort(list_distinct(list(rule_label))) AS rule_labels,
    CASE
        WHEN n_rule_rows = 0 THEN 'unlisted'
        WHEN NOT in_plan THEN 'not_in_plan'
        WHEN len(rule_labels) > 1 THEN 'conflict'
        WHEN n_rule_rows > 1 THEN 'repeated'
        WHEN len(rule_labels) = 0 THEN 'no_label'
        WHEN rule_labels[1] NOT IN ('100% CSN', 'CI Único', '100% CSN Total', 'CCTF', '100% CONV', '100% EB')
            THEN 'unknown_label'
        ELSE 'ok'
    END AS status
FROM mentions
WHERE project IS NOT NULL
GROUP BY project
