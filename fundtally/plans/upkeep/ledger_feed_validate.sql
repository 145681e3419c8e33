-- uses: feed_dates
SELECT DISTINCT
    feed_id, change_type, entry_id, posted_at, account_code, kind,
    CASE
        WHEN regexp_full_match(amount_text, ' *-?[0-9]{1,16}(\.[0-9]{1,2})? *') THEN amount_text::DECIMAL(18, 2)
    END AS amount,
    CASE
        WHEN coalesce(change_type, '') NOT IN ('I', 'U', 'D') THEN 'bad_type'
        WHEN entry_id IS NULL THEN 'no_entry'
        WHEN change_type = 'D' THEN 'ok'
        WHEN posted_at IS NULL THEN 'bad_date'
        WHEN amount IS NULL THEN 'bad_amount'
        ELSE 'ok'
    END AS status
FROM ledger_feed LEFT JOIN feed_dates USING (posted_text)
