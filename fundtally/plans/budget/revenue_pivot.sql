-- uses: month_funding
SELECT
    project,
    sum(if(nature = 'Repasse Nacional', revenue_budget, 0)) AS revenue_national,
    sum(if(nature = 'Acordos, Doações e Apoios', revenue_budget, 0)) AS revenue_grants,
    sum(if(nature = 'Empresas Atendidas', revenue_budget, 0)) AS revenue_companies,
    sum(if(nature IN ('Repasse Nacional', 'Acordos, Doações e Apoios', 'Empresas Atendidas'), 0, revenue_budget))
        AS revenue_other,
    sum(revenue_budget) AS revenue_total,
    count(DISTINCT nature)::INT AS n_natures
FROM month_funding
GROUP BY project
