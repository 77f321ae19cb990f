-- uses: live_vectors, recorded_queries
WITH scored AS (
    SELECT variable, year, filing_id, input_pos, @cosine(embedding, query_embedding) AS score
    FROM (SELECT *, unnest((SELECT list(variable) FROM recorded_queries)) AS variable FROM live_vectors)
    JOIN recorded_queries USING (variable) JOIN filings USING (filing_id)
)
SELECT variable, year,
       row_number() OVER (
           PARTITION BY variable, year ORDER BY round(score, 9) DESC, filing_id DESC, input_pos DESC
       )::INT AS rank,
       filing_id, input_pos, score
FROM scored QUALIFY rank <= 15
