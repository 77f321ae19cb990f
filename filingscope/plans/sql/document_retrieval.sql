WITH texts AS (
    SELECT doc_id, @cleaned(d.text) AS clean, string_split(clean, ' ') AS pieces FROM documents d
), starts AS (
    SELECT *, unnest(range(0, if(len(pieces) > 500, len(pieces), 1), 450)) AS start
    FROM texts WHERE length(clean) >= 200
), chunks AS (
    SELECT doc_id, (start // 450)::INT AS chunk_pos, least(len(pieces) - start, 500)::INT AS words,
           array_to_string(pieces[start + 1:start + 500], ' ') AS text, 'thble thtion thing attion erble' AS query
    FROM starts
), pool AS (
    SELECT doc_id, chunk_pos, words, @hashed_vector(text) AS vector, @hashed_vector(query) AS query_vector,
           regexp_matches(lower(text), 'thble|thtion') AS keyword_hit
    FROM chunks QUALIFY keyword_hit OR NOT bool_or(keyword_hit) OVER (PARTITION BY doc_id)
), scored AS (
    SELECT doc_id, chunk_pos, words, @cosine(vector, query_vector) AS score FROM pool
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, chunk_pos DESC)::INT AS rank,
       chunk_pos, words, score
FROM scored QUALIFY rank <= 3
