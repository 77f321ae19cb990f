-- uses: trial_matches
WITH parts AS (
    SELECT unnest([1, 3, 5, 10, 15]) AS top_k, variable, copies AS labels
    FROM variable_catalog LEFT JOIN resolved_labels USING (variable)
    UNION ALL BY NAME
    SELECT top_k, variable, copies AS matched FROM trial_matches WHERE overlap = 50 AND mode = 'both'
    UNION ALL BY NAME
    SELECT top_k, variable, hits, context_words, len(answers) AS extracted
    FROM trial_extractions WHERE overlap = 50 AND mode = 'both'
)
SELECT top_k, variable, coalesce(sum(COLUMNS(* EXCLUDE (top_k, variable))), 0)::BIGINT FROM parts GROUP BY ALL
