-- uses: ledger_feed_validate
WITH accepted AS (
    SELECT v.*, received_at FROM ledger_feed_validate v JOIN ledger_feed USING (feed_id) WHERE status = 'ok'
), states AS (
    SELECT DISTINCT
        entry_id, feed_id, received_at,
        if(change_type = 'D', NULL, struct_pack(posted_at, account_code, kind, amount)) AS state
    FROM (SELECT * FROM ledger_entries UNION ALL BY NAME SELECT * FROM accepted)
), changes AS (
    SELECT *, lag(state) OVER (PARTITION BY entry_id ORDER BY feed_id NULLS FIRST) AS former
    FROM states
    QUALIFY feed_id IS NOT NULL AND state IS DISTINCT FROM former
)
SELECT
    feed_id, side, entry_id, received_at, state.posted_at, state.account_code, state.kind,
    if(side = 'book', state.amount, -state.amount) AS amount,
    coalesce(received_at >= last_day(state.posted_at) + INTERVAL 5 DAY, false) AS after_close
FROM (SELECT *, 'book' AS side FROM changes UNION ALL SELECT * REPLACE (former AS state), 'reverse' FROM changes)
WHERE state IS NOT NULL
