-- Numbers are worked out in whole hundredths. For integers, (2n + sign(n) * |d|) // 2d is n / d to the nearest.
-- uses: monthly_plan_ratio
WITH cents AS (
    SELECT snapshot_label, project, month_no, (COLUMNS('expense|revenue') * 100)::HUGEINT FROM monthly_plan_ratio
), numbers AS (
    SELECT *, (20000 * revenue_budget + sign(revenue_budget) * abs(expense_planned))
        // nullif(2 * expense_planned, 0) AS p
    FROM cents
)
SELECT
    snapshot_label, project, month_no,
    [
        format('{}{:,}.{:02d}', if(n < 0, '-', ''), (abs(n) // 100)::BIGINT, (abs(n) % 100)::INT)
        FOR n IN [COLUMNS('expense|revenue')]
    ][1],
    if(p < 0, '-', '') || (abs(p) // 100) || '.' || lpad((abs(p) % 100)::VARCHAR, 2, '0') || '%' AS plan_ratio_percent
FROM numbers
