-- uses: all_entities_appropriation
SELECT
    CASE grouping(zone_name, a.entity_id, rule_label)
        WHEN 0 THEN 'rule' WHEN 1 THEN 'entity' WHEN 3 THEN 'zone' ELSE 'all'
    END AS total_level,
    zone_name, a.entity_id, rule_label,
    count(*) AS n_rows,
    count(*) - count(appropriated_ytd) AS n_without_amount,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(budget), 0) AS budget,
    coalesce(sum(spent_ytd), 0) AS spent_ytd,
    coalesce(sum(appropriated_month), 0) AS appropriated_month,
    coalesce(sum(appropriated_ytd), 0) AS appropriated_ytd
FROM all_entities_appropriation a LEFT JOIN entities e ON e.entity_id = a.entity_id
GROUP BY ROLLUP (zone_name, a.entity_id, rule_label)
