-- The ranked pools of the filings named in a table, under a chunk size, an overlap and a number of hash buckets.
-- uses: clean_sections, variable_settings
WITH cut AS (
    SELECT filing_id, section, section_pos, start,
           array_to_string(string_split(text, ' ')[start + 1:start + <2>], ' ') AS text
    FROM (
        SELECT *, unnest(range(0, if(words > <2>, words, 1), <2> - <3>)) AS start
        FROM clean_sections SEMI JOIN <1> USING (filing_id) WHERE kept
    )
), embedded AS MATERIALIZED (
    SELECT *, lower(text) AS lowered, @hashed_counts(text, <4>) AS vector FROM cut
), searches AS MATERIALIZED (
    SELECT variable, sections, keywords, @hashed_counts(query, <4>) AS query_vector FROM variable_settings WHERE known
), flagged AS (
    SELECT filing_id, variable, section_pos, start, text, @cosine(vector, query_vector) AS score,
           2 * list_contains(sections, section)::INT
               + (len(list_filter(keywords, lambda keyword: contains(lowered, keyword))) > 0)::INT AS tier
    FROM (SELECT *, unnest((SELECT list(variable) FROM searches)) AS variable FROM embedded)
    JOIN searches USING (variable)
)
SELECT filing_id, variable, text,
       row_number() OVER (search ORDER BY tier DESC, round(score, 9) DESC, section_pos DESC, start DESC) AS rank
FROM flagged WINDOW search AS (PARTITION BY filing_id, variable)
QUALIFY tier = max(tier) OVER search
