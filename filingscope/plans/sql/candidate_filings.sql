-- uses: serving_filings
SELECT * FROM serving_filings QUALIFY padded = max(padded) OVER (PARTITION BY company, year)
