-- uses: facts_in_scope
SELECT snapshot_label, project, sum(COLUMNS('^(revenue|expense)_')) FROM facts_in_scope GROUP BY ALL
