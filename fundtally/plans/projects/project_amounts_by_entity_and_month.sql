-- uses: month_labels, cost_centers, center_spend_by_closing_month
WITH facts AS (
    SELECT * FROM budget_facts JOIN month_labels ON contains(lower(snapshot_label), mark)
    WHERE year_month BETWEEN 202501 AND 202512 AND entity_id IS NOT NULL AND project IS NOT NULL
), expense AS (
    SELECT * FROM facts WHERE action_name IS NOT NULL AND expense_budget IS NOT NULL
), budgets AS (
    SELECT entity_id, month_no, project, sum(expense_budget) AS budget FROM expense GROUP BY ALL
), revenues AS (
    SELECT entity_id, month_no, project, sum(cell) AS revenue
    FROM (
        SELECT entity_id, month_no, snapshot_label, project, nature_code, nature, sum(revenue_budget) AS cell
        FROM facts WHERE nature IS NOT NULL GROUP BY ALL
    )
    WHERE cell > 0
    GROUP BY ALL
), spend AS (
    SELECT entity_id, month_no, project, sum(spent_month) AS in_month, sum(spent_ytd) AS in_year
    FROM (SELECT DISTINCT entity_id, month_no, project, cost_center
        FROM expense JOIN cost_centers USING (project, action_name))
    JOIN center_spend_by_closing_month USING (month_no, cost_center)
    GROUP BY ALL
), figures AS (
    SELECT
        entity_id, month_no, project, coalesce(listed_label, 'Outra Regra') AS rule_label, revenue, budget,
        revenue::DOUBLE / nullif(budget, 0)::DOUBLE AS coefficient,
        coalesce(in_month, 0) AS spent_month,
        coalesce(in_year, 0) AS spent_ytd
    FROM budgets
    LEFT JOIN revenues USING (entity_id, month_no, project)
    LEFT JOIN spend USING (entity_id, month_no, project)
    LEFT JOIN (SELECT project, min(rule_label) AS listed_label FROM project_rules GROUP BY ALL) USING (project)
)
SELECT
    *,
    CASE
        WHEN rule_label IN ('100% CSN', 'CI Único') THEN spent_month::DOUBLE * coefficient
        WHEN rule_label = '100% CSN Total' THEN 0
    END AS appropriated_month,
    CASE
        WHEN rule_label IN ('100% CSN', 'CI Único') THEN spent_ytd::DOUBLE * coefficient
        WHEN rule_label = '100% CSN Total' THEN revenue::DOUBLE
    END AS appropriated_ytd
FROM figures
