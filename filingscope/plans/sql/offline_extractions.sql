-- uses: filing_variables, ranked_pools
WITH contexts AS (
    SELECT filing_id, variable, count(*) AS hits, sum(words) AS context_words,
           string_agg(text, E'\n\n---\n\n' ORDER BY rank) AS context
    FROM ranked_pools WHERE rank <= 3 GROUP BY ALL
)
SELECT filing_id, variable, coalesce(hits, 0) AS hits, coalesce(context_words, 0) AS context_words, context,
       @pattern_matches(context, pattern) AS answers, coalesce(array_to_string(answers, ', '), '') AS extracted_values
FROM filing_variables LEFT JOIN contexts USING (filing_id, variable)
