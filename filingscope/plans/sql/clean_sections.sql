WITH raw AS (
    SELECT filing_id, unnest(['section_1', 'section_7', 'section_7A', 'section_8']) AS section,
           unnest([0, 1, 2, 3]) AS section_pos, unnest([section_1, section_7, section_7a, section_8]) AS written
    FROM filings
)
SELECT filing_id, section, section_pos, @cleaned(written) AS text, length(text)::INT AS chars,
       if(text = '', 0, len(string_split(text, ' ')))::INT AS words, chars >= 200 AS kept
FROM raw
