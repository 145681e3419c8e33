SELECT
    min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id, posted_at, account_code, amount,
    count(DISTINCT entry_id) AS n_entries, amount::DECIMAL(38, 2) * (n_entries - 1) AS excess
FROM ledger_entries
WHERE kind = 'DESPESA' AND posted_at IS NOT NULL AND account_code IS NOT NULL AND amount > 0
GROUP BY posted_at, account_code, amount, memo
HAVING n_entries > 1
