SELECT DISTINCT
    feed_id, entry_id, change_type, amount AS original_amount,
    (epoch_us(received_at) - epoch_us(loaded_at)) // 1000000 AS delay_seconds
FROM ledger_feed JOIN ledger_entries USING (entry_id)
WHERE change_type IN ('U', 'D') AND received_at BETWEEN loaded_at AND loaded_at + INTERVAL 30 DAY
