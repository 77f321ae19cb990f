-- uses: embedded_chunks, variable_settings
WITH searches AS (
    SELECT filing_id, unnest((SELECT list(variable) FROM variable_catalog)) AS variable FROM filings
    UNION SELECT filing_id, variable FROM variable_questions
), flagged AS (
    SELECT filing_id, variable, known, chunk_id, input_pos, text, words, @cosine(vector, query_vector) AS score,
           list_contains(sections, section) AS in_scope,
           len(list_filter(keywords, lambda keyword: contains(lowered, keyword))) > 0 AS keyword_hit
    FROM searches JOIN embedded_chunks USING (filing_id) JOIN variable_settings USING (variable)
), scoped AS (
    SELECT * FROM flagged QUALIFY in_scope OR NOT bool_or(in_scope) OVER (PARTITION BY filing_id, variable)
), keyed AS (
    SELECT * FROM scoped QUALIFY keyword_hit OR NOT bool_or(keyword_hit) OVER (PARTITION BY filing_id, variable)
)
SELECT *,
       row_number() OVER (PARTITION BY filing_id, variable ORDER BY round(score, 9) DESC, input_pos DESC)::INT AS rank
FROM keyed
