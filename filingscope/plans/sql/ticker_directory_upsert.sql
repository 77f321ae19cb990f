-- uses: first_entries, ticker_directory_scan
WITH newest AS (
    SELECT upper(s.ticker) AS ticker, cik, title, download_id
    FROM ticker_directory_scan s JOIN directory_downloads USING (download_id)
    QUALIFY row_number() OVER (PARTITION BY upper(s.ticker) ORDER BY fetched_at DESC, download_id DESC, entry_pos) = 1
)
SELECT ticker, coalesce(n.cik, e.cik) AS cik, if(download_id IS NULL, e.title, n.title) AS title, download_id,
       CASE WHEN e.cik IS NULL THEN 'inserted' WHEN e.cik <> n.cik THEN 'updated' ELSE 'kept' END AS change
FROM first_entries e FULL JOIN newest n USING (ticker)
