-- uses: candidate_filings, early_candidate_filings
WITH first_fill AS (SELECT *, 1 AS cached_in FROM early_candidate_filings WHERE requested_at < TIMESTAMP '2024-03-15')
SELECT lower(company) || '_' || c.year AS cache_key, filing_id, cached_in,
       filing_id = min(filing_id) OVER (PARTITION BY company, c.year) AS is_first,
       filename, @section_chars(f) AS section_chars
FROM (FROM first_fill UNION ALL SELECT *, 2 FROM candidate_filings ANTI JOIN first_fill USING (company, year)) c
JOIN filings f USING (filing_id)
