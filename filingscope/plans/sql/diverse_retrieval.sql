-- uses: ranked_pools
WITH RECURSIVE pool AS (
    SELECT p.*, vector FROM ranked_pools p JOIN embedded_chunks USING (filing_id, input_pos) WHERE known
), picks AS (
    SELECT DISTINCT filing_id, variable, []::INT[] AS taken, []::INT[][] AS vectors FROM pool
    UNION ALL
    SELECT filing_id, variable, list_append(taken, input_pos), list_append(vectors, vector)
    FROM picks JOIN pool USING (filing_id, variable)
    WHERE len(taken) < 3 AND NOT list_contains(taken, input_pos)
    QUALIFY row_number() OVER (
        PARTITION BY filing_id, variable
        ORDER BY round(
            0.7 * score - 0.3 * coalesce(list_max(list_transform(vectors, lambda other: @cosine(other, vector))), 0), 9
        ) DESC, input_pos DESC
    ) = 1
)
SELECT filing_id, variable, len(taken)::INT AS rank, chunk_id, score
FROM picks JOIN pool USING (filing_id, variable) WHERE input_pos = taken[-1]
