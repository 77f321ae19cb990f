-- uses: variable_settings
SELECT variable, known, query, coalesce(array_to_string(sections, '|'), '') AS sections,
       coalesce(array_to_string(keywords, '|'), '') AS keywords, array_to_string(query_vector, ',') AS counts,
       (SELECT count(*) FROM variable_questions q WHERE q.variable = s.variable) AS questions
FROM variable_settings s
