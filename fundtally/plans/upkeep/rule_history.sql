-- uses: rules_csv_read
WITH moments AS (
    SELECT * FROM rules_csv_read WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY project, received_at ORDER BY file_id DESC, line_no DESC) = 1
), starts AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY project ORDER BY received_at)
    QUALIFY row_number() OVER in_time = 1 OR rule_label IS DISTINCT FROM lag(rule_label) OVER in_time
)
SELECT
    project, (row_number() OVER in_order)::INT AS version_no, rule_label,
    received_at AS valid_from, lead(received_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY project ORDER BY received_at)
