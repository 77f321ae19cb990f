-- uses: first_entries
SELECT r.company, r.year, r.requested_at, e.cik, f.filing_id, f.landed_at, @stripped(f.cik) = e.cik AS padded
FROM (SELECT upper(company) AS company, year, min(requested_at) AS requested_at FROM filing_requests GROUP BY 1, 2) r
JOIN first_entries e ON r.company = e.ticker
JOIN filings f ON f.year = r.year AND f.split = 'train' AND @stripped(f.cik) IN (e.cik, e.cik_unpadded)
