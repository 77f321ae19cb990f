-- uses: resolve_filings, offline_extractions
SELECT r.company, r.year, variable, filing_id, extracted_values, count(DISTINCT request_id) AS requests,
       min(requested_at) AS first_requested_at
FROM filing_requests q JOIN resolve_filings r ON r.company = upper(q.company) AND r.year = q.year
JOIN offline_extractions USING (filing_id)
GROUP BY ALL
