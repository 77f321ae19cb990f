-- uses: resolve_filings, early_candidate_filings, embedded_chunks
SELECT company, year, chunk_id, filing_id, words, array_to_string(vector, ',') AS counts,
       CASE WHEN early_id IS NULL THEN 'inserted' WHEN early_id = filing_id THEN 'kept' ELSE 'replaced' END AS action
FROM resolve_filings
LEFT JOIN (SELECT company, year, min(filing_id) AS early_id FROM early_candidate_filings GROUP BY ALL)
    USING (company, year)
JOIN embedded_chunks USING (filing_id)
