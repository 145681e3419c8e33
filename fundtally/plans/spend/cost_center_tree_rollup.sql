-- uses: yearly_spend
WITH nodes AS (
    SELECT company_id, code, caption, string_split(code, '.') AS path, coalesce(spent, 0) AS own_spent
    FROM cost_center_master LEFT JOIN yearly_spend ON cost_center = code
)
SELECT
    n.company_id, n.code, n.caption, len(n.path)::INT AS tree_depth, count(d.code) AS n_descendants,
    n.own_spent, n.own_spent + coalesce(sum(d.own_spent), 0) AS total_spent
FROM nodes n
LEFT JOIN nodes d ON d.company_id = n.company_id AND d.path[1] = n.path[1] AND starts_with(d.code, n.code || '.')
GROUP BY n.company_id, n.code, n.caption, n.path, n.own_spent
