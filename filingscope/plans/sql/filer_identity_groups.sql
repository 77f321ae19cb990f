-- uses: ticker_directory_scan
WITH RECURSIVE links AS (
    SELECT upper(ticker) AS ticker, @padded(cik_str) AS cik
    FROM ticker_directory WHERE ticker IS NOT NULL AND cik_str IS NOT NULL
    UNION SELECT upper(ticker), cik FROM ticker_directory_scan
), reached AS (
    SELECT ticker, cik FROM links
    UNION SELECT r.ticker, b.cik FROM reached r JOIN links a ON a.cik = r.cik JOIN links b ON b.ticker = a.ticker
)
SELECT ticker, min(cik) AS group_cik, count(*) OVER (PARTITION BY min(cik)) AS tickers, count(*) AS ciks
FROM reached GROUP BY ticker
