-- uses: ranked_pools
WITH attempts AS (
    SELECT filing_id, variable, pattern, attempt, 3 << (attempt - 1) AS top_k, count(*) AS pool_size,
           string_agg(text, E'\n\n---\n\n' ORDER BY rank) FILTER (rank <= 3 << (attempt - 1)) AS context
    FROM (SELECT *, unnest(range(1, 12)) AS attempt FROM ranked_pools) JOIN variable_catalog USING (variable)
    WHERE pattern IS NOT NULL GROUP BY ALL
), answered AS (
    SELECT *, @pattern_matches(context, pattern) AS answers FROM attempts WHERE attempt = 1 OR top_k < 2 * pool_size
)
SELECT filing_id, variable, attempt::INT AS rounds, top_k::INT AS top_k, least(top_k, pool_size)::INT AS chunks_read,
       coalesce(array_to_string(answers, ', '), '') AS extracted_values
FROM answered WHERE len(answers) > 0 OR top_k >= pool_size
QUALIFY attempt = min(attempt) OVER (PARTITION BY filing_id, variable)
