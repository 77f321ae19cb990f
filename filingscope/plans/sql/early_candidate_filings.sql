-- uses: serving_filings
SELECT * FROM serving_filings
WHERE landed_at < TIMESTAMP '2024-03-15'
QUALIFY padded = max(padded) OVER (PARTITION BY company, year)
