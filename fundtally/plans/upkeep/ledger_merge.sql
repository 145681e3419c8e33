-- uses: ledger_feed_validate
SELECT entry_id, posted_at, account_code, kind, amount, feed_id AS last_feed_id
FROM (SELECT * FROM ledger_entries UNION ALL BY NAME SELECT * FROM ledger_feed_validate WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY feed_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'D'
