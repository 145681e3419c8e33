WITH entries AS (
    SELECT DISTINCT entry_id, account_code, amount, posted_at::DATE AS posted_on
    FROM ledger_entries
    WHERE kind = 'DESPESA' AND posted_at IS NOT NULL AND account_code IS NOT NULL
)
SELECT
    r.entry_id AS reversal_id, r.amount, o.entry_id AS original_id, (r.posted_on - o.posted_on)::INT AS days_apart,
    date_trunc('month', r.posted_on) <> date_trunc('month', o.posted_on) AS crosses_month
FROM entries r
LEFT JOIN entries o
    ON o.account_code = r.account_code AND o.amount = -r.amount AND r.posted_on - o.posted_on BETWEEN 0 AND 60
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.entry_id ORDER BY o.posted_on DESC, o.entry_id DESC) = 1
