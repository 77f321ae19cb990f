WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id AS id, a.label = c.label AS alike,
           coalesce(list_sum(list_transform(a.steps, lambda x, i: x * c.steps[i])), 0)::BIGINT AS score
    FROM points a JOIN points c ON c.vec_id <> a.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
       n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score::HUGEINT BETWEEN 50 * p.score::HUGEINT AND 95 * p.score::HUGEINT
QUALIFY rank <= 3
