WITH named AS (
    SELECT n.variable, c.variable IS NOT NULL AS known, coalesce(query, 'What is the ' || n.variable || '?') AS query,
           list_filter(coalesce(sections, []), lambda one: one IS NOT NULL) AS sections,
           list_filter(coalesce(keywords, []), lambda one: one IS NOT NULL) AS keywords
    FROM (SELECT variable FROM variable_catalog UNION SELECT variable FROM variable_questions) n
    LEFT JOIN variable_catalog c ON c.variable = n.variable
    WHERE n.variable IS NOT NULL
)
SELECT *, @hashed_vector(query) AS query_vector FROM named
