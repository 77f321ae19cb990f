-- uses: numbered_chunks
WITH checks AS (
    SELECT *, unnest(['section_1', 'section_7', 'section_7A', 'section_8']) AS section
    FROM (SELECT variable, sections, unnest(list_distinct(keywords)) AS keyword FROM variable_catalog)
)
SELECT variable, keyword, section, count(chunk_id) AS chunks,
       count(*) FILTER (contains(lowered, keyword)) AS hit_chunks,
       count(DISTINCT filing_id) FILTER (contains(lowered, keyword)) AS hit_filings,
       coalesce(list_contains(sections, section), false) AS in_scope, keyword <> lower(keyword) AS never_hits
FROM checks LEFT JOIN numbered_chunks USING (section) GROUP BY variable, keyword, section, sections
