-- uses: resolve_filings, filing_variables, recorded_ranks, numbered_chunks
WITH hits AS (
    SELECT * FROM recorded_ranks JOIN numbered_chunks USING (filing_id, input_pos, chunk_id) WHERE stored_rank <= 3
), answers AS (
    SELECT filing_id, variable, unnest(found) AS answer, unnest(range(len(found))) AS answer_pos
    FROM (
        SELECT *, @pattern_matches(context, pattern) AS found
        FROM (
            SELECT filing_id, variable, string_agg(text, E'\n\n---\n\n' ORDER BY stored_rank) AS context
            FROM hits GROUP BY ALL
        ) JOIN variable_catalog USING (variable)
    )
), numbers AS (
    SELECT filing_id, input_pos, list(@canonical_form(piece)) AS forms
    FROM (SELECT DISTINCT filing_id, input_pos, rtrim(unnest(string_split(text, ' ')), '.,;:') AS piece FROM hits)
    GROUP BY ALL
), stated AS (
    SELECT filing_id, variable, input_pos, string_agg(answer, ', ' ORDER BY answer_pos) AS listed
    FROM (SELECT *, @canonical_form(answer) AS form FROM answers)
    JOIN hits USING (filing_id, variable) JOIN numbers USING (filing_id, input_pos)
    WHERE if(form[1] = 'n', list_contains(forms, form),
             form <> 't' AND contains(replace(replace(lowered, ',', ''), '$', ''), form[2:]))
    GROUP BY ALL
), pools AS (
    SELECT filing_id, variable, count(*) AS members, count(*) - count(vector_id) AS without_vector
    FROM ranked_pools LEFT JOIN live_vectors USING (filing_id, input_pos) GROUP BY ALL
)
SELECT company, year, variable, coalesce(stored_rank, 0) AS rank, filing_id, coalesce(members, 0)::INT AS pool_size,
       coalesce(without_vector, 0)::INT AS unusable, chunk_id, stored_score AS score, md5(text) AS text_md5,
       coalesce(listed, '') AS stated_values
FROM resolve_filings JOIN filing_variables USING (filing_id) LEFT JOIN pools USING (filing_id, variable)
LEFT JOIN hits USING (filing_id, variable) LEFT JOIN stated USING (filing_id, variable, input_pos)
