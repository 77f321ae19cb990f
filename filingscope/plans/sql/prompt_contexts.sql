-- uses: resolve_filings, offline_extractions
SELECT company, year, filing_type, variable, hits::INT AS chunks, context
FROM (SELECT DISTINCT upper(company) AS company, year, coalesce(filing_type, '10-K') AS filing_type
    FROM filing_requests)
JOIN resolve_filings USING (company, year) JOIN offline_extractions USING (filing_id)
WHERE hits > 0
