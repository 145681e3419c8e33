SELECT * FROM ledger_entries WHERE kind = 'DESPESA' AND year(posted_at) = 2025
