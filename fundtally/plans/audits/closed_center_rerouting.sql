-- uses: yearly_spend
WITH RECURSIVE walk(company_id, code, seen, next_code, outcome) AS (
    SELECT company_id, code, [code], successor_code, NULL::VARCHAR
    FROM cost_center_master WHERE active = 'f' AND length(code) = 16
    UNION ALL
    SELECT
        w.company_id, w.code, list_append(seen, m.code), m.successor_code,
        CASE
            WHEN m.code IS NULL THEN 'dead_end'
            WHEN m.active = 't' THEN 'resolved'
            WHEN list_contains(seen, m.code) THEN 'loop'
        END
    FROM walk w LEFT JOIN cost_center_master m ON m.company_id = w.company_id AND m.code = next_code
    WHERE outcome IS NULL
)
SELECT
    company_id, code, outcome,
    CASE WHEN outcome = 'resolved' THEN seen[-1] END AS final_code,
    CASE WHEN outcome = 'resolved' THEN len(seen)::INT - 1 END AS hops,
    coalesce(spent, 0) AS stranded
FROM walk LEFT JOIN yearly_spend ON cost_center = code
WHERE outcome IS NOT NULL
