-- uses: rows_with_spend
SELECT
    *,
    sum(spent_month) OVER (PARTITION BY project) AS project_spent_month,
    sum(spent_ytd) OVER (PARTITION BY project) AS project_spent_ytd
FROM rows_with_spend
