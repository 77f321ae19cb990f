-- uses: first_entries
SELECT DISTINCT request_id, upper(company) AS ticker, entry_pos, cik, cik_unpadded,
       lower(upper(company)) || '_' || year AS cache_key
FROM filing_requests LEFT JOIN first_entries e ON upper(company) = e.ticker
