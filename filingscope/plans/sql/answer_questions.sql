-- uses: ranked_pools
WITH contexts AS (
    SELECT question_id, variable, string_agg(chunk_id, ', ' ORDER BY rank) AS chunk_ids,
           string_agg(text, E'\n\n---\n\n' ORDER BY rank) AS context
    FROM variable_questions JOIN ranked_pools USING (filing_id, variable) WHERE rank <= coalesce(top_k, 3) GROUP BY ALL
), answers AS (
    SELECT question_id, chunk_ids, min(question_id) OVER (PARTITION BY variable, context) AS paid_by,
           list_filter(
               regexp_split_to_array(context, '\n|\. '),
               lambda piece:
                   regexp_extract(lower(variable), '[a-z0-9]+') IN regexp_extract_all(lower(piece), '[a-z0-9]+')
           ) AS pieces
    FROM contexts
), figures AS (
    SELECT *, regexp_extract_all(array_to_string(pieces, ' '), '[^ ]*[0-9][^ ]*') AS found FROM answers
)
SELECT question_id, if(paid_by IS NULL, 'rejected', 'answered') AS status, coalesce(chunk_ids, '') AS chunk_ids,
       coalesce(array_to_string(list_filter(found, lambda one, pos: list_position(found, one) = pos), ', '), '')
           AS extracted_values,
       paid_by
FROM variable_questions LEFT JOIN figures USING (question_id)
