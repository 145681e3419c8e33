SELECT DISTINCT
    entry_id, posted_at, right(account_code, 16) AS cost_center, kind, amount,
    CASE
        WHEN posted_at IS NULL THEN 'no_date'
        WHEN account_code IS NULL OR length(account_code) < 16 OR account_code LIKE '% ' THEN 'bad_code'
        WHEN coalesce(kind, '') NOT IN ('DESPESA', 'RECEITA', 'TRANSFERÊNCIA') THEN 'bad_kind'
        WHEN amount IS NULL THEN 'no_amount'
        ELSE 'ok'
    END AS status
FROM ledger_entries
