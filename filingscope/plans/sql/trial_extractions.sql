-- uses: clean_sections, resolve_filings, variable_settings
WITH trials (size, overlap, top_k, mode) AS (
    VALUES (250, 25, 3, 'both'), (500, 0, 3, 'both'), (1000, 100, 3, 'both'),
           (500, 50, 1, 'both'), (500, 50, 3, 'both'), (500, 50, 5, 'both'), (500, 50, 10, 'both'),
           (500, 50, 15, 'both'), (500, 50, 3, 'sections_only'), (500, 50, 3, 'keywords_only'), (500, 50, 3, 'neither')
), starts AS (
    SELECT *, unnest(range(0, if(words > size, words, 1), size - overlap)) AS start
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT {'size': size, 'overlap': overlap}) FROM trials), max_depth := 2)
        FROM clean_sections SEMI JOIN resolve_filings USING (filing_id) WHERE kept
    )
), cut AS (
    SELECT size, overlap, filing_id, section, section_pos, start, least(words - start, size) AS words,
           array_to_string(string_split(text, ' ')[start + 1:start + size], ' ') AS text
    FROM starts
), embedded AS MATERIALIZED (
    SELECT *, @hashed_vector(text) AS vector FROM cut
), flagged AS (
    SELECT *, @cosine(vector, query_vector) AS score,
           mode IN ('both', 'sections_only') AND list_contains(sections, section) AS in_scope,
           mode IN ('both', 'keywords_only')
               AND len(list_filter(keywords, lambda keyword: contains(lower(text), keyword))) > 0 AS keyword_hit
    FROM (SELECT *, unnest((SELECT list(variable) FROM variable_catalog)) AS variable FROM embedded)
    JOIN variable_settings USING (variable) JOIN trials USING (size, overlap)
), ranked AS (
    SELECT *, (in_scope, keyword_hit) = max((in_scope, keyword_hit)) OVER search AS pooled,
           row_number() OVER (
               search ORDER BY in_scope DESC, keyword_hit DESC, round(score, 9) DESC, section_pos DESC, start DESC
           ) AS rank
    FROM flagged WINDOW search AS (PARTITION BY size, overlap, top_k, mode, filing_id, variable)
), contexts AS (
    SELECT size, overlap, top_k, mode, filing_id, variable, count(*) AS chunks, sum(words) AS embedded_words,
           count(*) FILTER (pooled) AS pool_size, count(*) FILTER (pooled AND rank <= top_k) AS hits,
           sum(words) FILTER (pooled AND rank <= top_k) AS context_words,
           string_agg(text, E'\n\n---\n\n' ORDER BY rank) FILTER (pooled AND rank <= top_k) AS context
    FROM ranked GROUP BY ALL
)
SELECT c.* EXCLUDE (context), @pattern_matches(context, pattern) AS answers
FROM contexts c JOIN variable_catalog USING (variable)
