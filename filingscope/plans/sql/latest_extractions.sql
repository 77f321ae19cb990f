-- uses: resolve_filings, filing_variables, latest_replies, chunk_filings
SELECT company, year, variable, coalesce(n, 0) AS attempts, reply_id, coalesce(l.status, 'missing') AS status,
       coalesce(extracted_values, '') AS extracted_values,
       l.status IS DISTINCT FROM 'ok' AND filing_id IN (SELECT filing_id FROM chunk_filings) AS retry
FROM resolve_filings JOIN filing_variables USING (filing_id)
LEFT JOIN latest_replies l USING (company, year, variable)
LEFT JOIN (SELECT company, year, variable, count(*) AS n FROM parsed_replies GROUP BY ALL)
    USING (company, year, variable)
