-- uses: stating_chunks, recorded_ranks
WITH positions AS (
    SELECT company, year, variable, value,
           [min(rank) FILTER (rank <= 15), min(stored_rank) FILTER (stored_rank <= 15)] AS places
    FROM (FROM formed_labels SEMI JOIN variable_catalog USING (variable))
    JOIN resolve_filings USING (company, year) JOIN stating_chunks USING (filing_id, form)
    LEFT JOIN ranked_pools USING (filing_id, variable, input_pos)
    LEFT JOIN recorded_ranks USING (filing_id, variable, input_pos)
    GROUP BY ALL
)
SELECT embedder, variable, count(*) AS labels, count(*) FILTER (place = 1) AS found_at_1,
       count(*) FILTER (place <= 3) AS found_at_3, count(place) AS found_at_15,
       avg(coalesce(1 / place, 0)) AS mean_reciprocal_rank
FROM (SELECT variable, unnest(['offline', 'stored']) AS embedder, unnest(places) AS place FROM positions)
GROUP BY ALL
