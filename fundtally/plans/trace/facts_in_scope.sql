SELECT * FROM budget_facts WHERE entity_id = 26 AND year_month BETWEEN 202501 AND 202512
