-- uses: feed_dates
SELECT feed_id, entry_id, posted_text, posted_at
FROM ledger_feed JOIN feed_dates USING (posted_text)
WHERE month(posted_at) = 6
