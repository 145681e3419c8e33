-- Numbers are worked out in whole hundredths. For integers, (2n + sign(n) * |d|) // 2d is n / d to the nearest.
-- uses: calculated_rows_by_month
WITH cents AS (
    SELECT
        project, action_name, rule_label, cost_center, unit_name,
        (COLUMNS('budget|revenue|spent') * 100)::HUGEINT
    FROM calculated_rows_by_month
    WHERE month_no = 6 AND rule_label <> 'Outra Regra' AND appropriated_ytd IS DISTINCT FROM 0
), numbers AS (
    SELECT
        project, action_name, rule_label, cost_center, unit_name,
        expense_budget, project_budget, revenue_national, revenue_grants, revenue_companies, project_revenue,
        (200 * r + abs(b)) // (2 * b) AS coefficient,
        spent_month, spent_ytd, project_spent_month, project_spent_ytd,
        CASE
            WHEN rule_label IN ('100% CSN', 'CI Único')
                THEN (2 * project_spent_month * r + sign(project_spent_month) * abs(b)) // (2 * b)
            WHEN rule_label = '100% CSN Total' THEN 0
        END AS appropriated_month,
        CASE
            WHEN rule_label IN ('100% CSN', 'CI Único')
                THEN (2 * project_spent_ytd * r + sign(project_spent_ytd) * abs(b)) // (2 * b)
            WHEN rule_label = '100% CSN Total' THEN project_revenue
        END AS appropriated_ytd
    FROM (SELECT *, unmasked_revenue AS r, nullif(unmasked_budget, 0) AS b FROM cents)
)
SELECT
    project, action_name, rule_label, cost_center, unit_name,
    [
        format('{}{:,}.{:02d}', if(n < 0, '-', ''), (abs(n) // 100)::BIGINT, (abs(n) % 100)::INT)
        FOR n IN [COLUMNS('budget|revenue|coefficient|spent|appropriated')]
    ][1]
FROM numbers
