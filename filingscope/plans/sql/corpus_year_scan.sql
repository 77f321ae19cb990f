SELECT filing_id, year, cik,
       (7 - list_count([section_1, section_1a, section_2, section_3, section_7, section_7a, section_8]))::INT
           AS null_sections,
       @section_chars(f) AS section_chars, md5(section_7) AS section_7_md5
FROM filings f
WHERE split = 'train' AND year IN (SELECT year FROM filing_requests)
