WITH judged AS (
    SELECT DISTINCT *, CASE WHEN body IS NULL OR error_code IS NOT NULL THEN 'failed'
                            WHEN try(json_type(body)) = 'OBJECT' THEN 'ok' ELSE 'unparsable' END AS status
    FROM model_replies
), opened AS (
    SELECT *, if(status = 'ok', body, '{}')::JSON AS reply,
           CASE WHEN json_exists(reply, '$.values') THEN json_extract(reply, '$.values')
                WHEN lower(json_extract(reply, '$.value')::VARCHAR)
                    NOT IN ('false', '0', '0.0', '""', '{}', '"null"', '"none"') THEN json_extract(reply, '$.value')
           END AS answer
    FROM judged
)
SELECT * EXCLUDE (reply, answer),
       CASE coalesce(json_type(answer), 'NULL') WHEN 'NULL' THEN []
           WHEN 'ARRAY' THEN json_extract_string(answer, '$[*]')
            ELSE [json_extract_string(answer, '$')] END AS answers,
       coalesce(array_to_string(list_transform(answers, lambda one: coalesce(one, 'None')), ', '), '')
           AS extracted_values,
       if(json_type(reply, '$.variable') = 'VARCHAR', reply ->> 'variable', NULL) AS echoed_variable,
       if(json_type(reply, '$.context') = 'VARCHAR', reply ->> 'context', NULL) AS quote
FROM opened
