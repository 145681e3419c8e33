WITH checks AS (
    SELECT
        m.company_id, m.code,
        contains(m.code, '.') AND p.code IS NULL AS missing_parent,
        m.active = 't' AND p.code IS NOT NULL AND p.active IS DISTINCT FROM 't' AS inactive_parent,
        coalesce(m.caption, '') = '' AS no_caption,
        coalesce(m.active, '') NOT IN ('t', 'f') AS odd_flag,
        len(string_split(m.code, '.')) = 3 AND length(m.code) <> 16 AS odd_length,
        EXISTS (
            SELECT 1 FROM cost_center_master o
            WHERE o.code = m.code AND o.company_id <> m.company_id AND o.caption <> m.caption
        ) AS caption_conflict
    FROM cost_center_master m
    LEFT JOIN cost_center_master p
        ON p.company_id = m.company_id AND p.code = nullif(regexp_replace(m.code, '\.[^.]*$', ''), m.code)
)
SELECT company_id, code, issue
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (company_id, code)) INTO NAME issue VALUE applies)
WHERE applies
