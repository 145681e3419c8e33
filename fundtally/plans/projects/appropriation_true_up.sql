-- Amounts are worked out in whole cents. For integers, (2n + sign(n) * |d|) // 2d is n / d to the nearest.
-- uses: project_amounts_by_entity_and_month
WITH cents AS (
    SELECT project, month_no, rule_label, (COLUMNS('revenue|budget|spent') * 100)::HUGEINT
    FROM project_amounts_by_entity_and_month
    WHERE entity_id = 26 AND appropriated_ytd IS NOT NULL
), amounts AS (
    SELECT
        project, month_no, rule_label,
        if(
            rule_label = '100% CSN Total', 0,
            (2 * spent_month * revenue + sign(spent_month) * abs(budget)) // nullif(2 * budget, 0)
        )::DECIMAL(36, 0) * 0.01 AS month_amount,
        if(
            rule_label = '100% CSN Total', revenue,
            (2 * spent_ytd * revenue + sign(spent_ytd) * abs(budget)) // nullif(2 * budget, 0)
        )::DECIMAL(36, 0) * 0.01 AS ytd_amount
    FROM cents
)
SELECT
    *,
    ytd_amount - lag(ytd_amount, 1, 0) OVER (PARTITION BY project ORDER BY month_no) AS to_book,
    to_book - month_amount AS catch_up
FROM amounts
