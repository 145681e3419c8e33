WITH records AS (
    SELECT
        file_id, line_no, received_at, regexp_replace(line_text, '\r$', '') AS record,
        regexp_extract(
            record,
            '^((?:"((?:[^"]|"")*)"|([^",][^,]*)?)(?:,(?:"((?:[^"]|"")*)"|([^",][^,]*)?))?)$',
            ['whole', 'quoted_project', 'bare_project', 'quoted_label', 'bare_label']
        ) AS parts
    FROM rule_file_lines
    WHERE line_no <> 1 AND record <> ''
), fields AS (
    SELECT
        file_id, line_no, received_at,
        nullif(concat(replace(parts.quoted_project, '""', '"'), parts.bare_project), '') AS project,
        nullif(concat(replace(parts.quoted_label, '""', '"'), parts.bare_label), '') AS rule_label,
        CASE
            WHEN parts.whole IS DISTINCT FROM record THEN 'malformed'
            WHEN project IS NULL THEN 'no_project'
            ELSE 'ok'
        END AS status
    FROM records
)
SELECT *, count(project) OVER (PARTITION BY file_id, project) > 1 AS is_repeated FROM fields
