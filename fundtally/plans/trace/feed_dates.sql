-- A text is readable if one of the three forms gives it back unchanged.
SELECT
    posted_text, n_rows,
    CASE WHEN year(moment) > 0
        AND trim(posted_text, ' ')
            IN (strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%d %H:%M:%S'), strftime(moment, '%d/%m/%Y'))
        THEN moment
    END AS posted_at
FROM (
    SELECT
        posted_text, count(*) AS n_rows,
        try_strptime(trim(posted_text, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y']) AS moment
    FROM ledger_feed GROUP BY posted_text
)
