-- uses: filing_variables, hybrid_retrieval
WITH contexts AS (
    SELECT filing_id, variable, string_agg(text, E'\n\n---\n\n' ORDER BY rank) AS context
    FROM hybrid_retrieval JOIN chunk_filings USING (filing_id, chunk_id) GROUP BY ALL
)
SELECT filing_id, variable, coalesce(array_to_string(@pattern_matches(context, pattern), ', '), '') AS extracted_values,
       if(context IS NULL, 'not_asked', 'ok') AS status
FROM filing_variables LEFT JOIN contexts USING (filing_id, variable)
