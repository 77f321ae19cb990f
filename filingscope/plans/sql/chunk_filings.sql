-- uses: clean_sections
WITH starts AS (SELECT *, unnest(range(0, if(words > 500, words, 1), 450)) AS start FROM clean_sections WHERE kept)
SELECT filing_id, section || '_' || (start // 450) AS chunk_id, section, section_pos, (start // 450)::INT AS chunk_pos,
       array_to_string(string_split(text, ' ')[start + 1:start + 500], ' ') AS text,
       least(words - start, 500)::INT AS words
FROM starts
