-- uses: judged_chunks
WITH phrases AS (
    SELECT DISTINCT filing_id, chunk_id, unnest(tokens[:-2]) || ' ' || unnest(tokens[2:]) AS phrase
    FROM (SELECT filing_id, chunk_id, regexp_extract_all(lowered, '[a-z0-9]+') AS tokens FROM numbered_chunks)
), totals AS (
    SELECT variable, count(*) FILTER (relevant) AS all_positives, count(*) FILTER (NOT relevant) AS all_negatives
    FROM judged_chunks GROUP BY ALL
), weighted AS (
    SELECT variable, phrase, count(*) FILTER (relevant) AS positives, count(*) FILTER (NOT relevant) AS negatives,
           positives / all_positives - negatives / all_negatives AS weight
    FROM judged_chunks JOIN phrases USING (filing_id, chunk_id) JOIN totals USING (variable)
    WHERE all_negatives > 0 AND NOT regexp_matches(phrase, '[0-9]')
    GROUP BY variable, phrase, all_positives, all_negatives HAVING positives > 0
)
SELECT variable, row_number() OVER (PARTITION BY variable ORDER BY round(weight, 9) DESC, phrase)::INT AS rank,
       phrase, positives, negatives, weight
FROM weighted QUALIFY rank <= 10
