-- uses: first_entries, resolve_filings
SELECT DISTINCT request_id, upper(q.company) AS company, q.year,
       CASE WHEN q.company IS NULL OR q.year IS NULL THEN 'incomplete'
            WHEN e.cik IS NULL THEN 'unknown_ticker'
            WHEN r.filing_id IS NULL THEN 'no_filing'
            WHEN g.company IS NULL THEN 'no_labels' END AS reason
FROM filing_requests q
LEFT JOIN first_entries e ON e.ticker = upper(q.company)
LEFT JOIN resolve_filings r ON r.company = upper(q.company) AND r.year = q.year
LEFT JOIN (SELECT DISTINCT company, year FROM ground_truth) g ON g.company = r.company AND g.year = r.year
WHERE g.company IS NULL
