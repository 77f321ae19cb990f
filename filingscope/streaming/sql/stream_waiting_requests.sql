-- uses: serving_filings
SELECT request_id,
       CASE WHEN filing_id IS NULL THEN 'waiting' WHEN landed_at > q.requested_at THEN 'waited'
            ELSE 'immediate' END AS state,
       filing_id, CASE WHEN filing_id IS NOT NULL THEN greatest(landed_at, q.requested_at) END AS ready_at
FROM filing_requests q JOIN first_entries ON ticker = upper(q.company)
LEFT JOIN serving_filings s ON s.company = ticker AND s.year = q.year
WHERE q.year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY landed_at, filing_id) = 1
