-- uses: stating_chunks
WITH labelled AS (
    SELECT DISTINCT filing_id, variable, form
    FROM (FROM formed_labels SEMI JOIN variable_catalog USING (variable)) JOIN resolve_filings USING (company, year)
    WHERE value IS NOT NULL
)
SELECT filing_id, variable, chunk_id, count(s.form) > 0 AS relevant
FROM labelled JOIN chunk_filings USING (filing_id) LEFT JOIN stating_chunks s USING (filing_id, form, chunk_id)
GROUP BY ALL
