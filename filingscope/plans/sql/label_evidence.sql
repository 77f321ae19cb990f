-- uses: stating_chunks
SELECT company, year, variable, value, filing_id, count(input_pos)::INT AS evidence_chunks,
       arg_min(chunk_id, input_pos) AS first_chunk_id
FROM (SELECT DISTINCT * FROM formed_labels WHERE variable IS NOT NULL AND value IS NOT NULL)
JOIN resolve_filings USING (company, year) LEFT JOIN stating_chunks USING (filing_id, form)
GROUP BY ALL
