-- The report's rows for each of the twelve closing months, with their amounts, before any is dropped.
-- uses: anchored_lines
WITH masked AS (
    SELECT
        month_no, project, action_name, rule_label, expense_budget, snapshot_label,
        if(is_anchor, budget, 0) AS project_budget,
        cost_center, cost_center_l2, unit_name,
        if(is_anchor, revenue, 0) AS project_revenue,
        revenue::DOUBLE / nullif(budget, 0)::DOUBLE AS coefficient,
        coalesce(spent_month, 0) AS spent_month,
        coalesce(spent_ytd, 0) AS spent_ytd,
        if(is_anchor, all_month, 0) AS project_spent_month,
        if(is_anchor, all_ytd, 0) AS project_spent_ytd,
        is_anchor,
        if(is_anchor, from_national, 0) AS revenue_national,
        if(is_anchor, from_grants, 0) AS revenue_grants,
        if(is_anchor, from_companies, 0) AS revenue_companies,
        revenue AS unmasked_revenue,
        budget AS unmasked_budget
    FROM anchored_lines
)
SELECT
    *,
    CASE
        WHEN rule_label IN ('100% CSN', 'CI Único') THEN project_spent_month::DOUBLE * coefficient
        WHEN rule_label = '100% CSN Total' THEN 0
    END AS appropriated_month,
    CASE
        WHEN rule_label IN ('100% CSN', 'CI Único') THEN project_spent_ytd::DOUBLE * coefficient
        WHEN rule_label = '100% CSN Total' THEN project_revenue::DOUBLE
    END AS appropriated_ytd
FROM masked
