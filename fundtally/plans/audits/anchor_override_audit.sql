-- uses: appropriation_base
SELECT
    project, anchor_unit,
    count(action_name) OVER of_project AS n_rows,
    count(*) FILTER (is_anchor) OVER of_project AS n_anchors,
    CASE
        WHEN n_rows = 0 THEN 'not_in_report'
        WHEN n_anchors = 0 THEN 'lost'
        WHEN n_anchors = 1 THEN 'ok'
        ELSE 'multiplied'
    END
        AS status,
    action_name AS single_action, cost_center AS single_center
FROM anchor_overrides LEFT JOIN appropriation_base USING (project)
WINDOW of_project AS (PARTITION BY project)
QUALIFY row_number() OVER (of_project ORDER BY is_anchor DESC, action_name, rule_label, cost_center, unit_name) = 1
