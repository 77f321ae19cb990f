-- uses: filers, chunk_filings
SELECT year, split, count(DISTINCT filing_id) AS filings, count(DISTINCT filer) AS filers,
       count(DISTINCT filing_id) FILTER (filer IS NULL) AS no_filer,
       count(DISTINCT filer) FILTER (in_train IS NULL) AS not_in_train,
       count(*) FILTER (chunk_id = 'section_1_0') AS with_section_1,
       count(*) FILTER (chunk_id = 'section_7_0') AS with_section_7,
       count(*) FILTER (chunk_id = 'section_7A_0') AS with_section_7a,
       count(*) FILTER (chunk_id = 'section_8_0') AS with_section_8,
       count(*) FILTER (chunk_id IS NULL) AS no_chunks, count(chunk_id) AS chunks
FROM filers LEFT JOIN chunk_filings USING (filing_id)
LEFT JOIN (SELECT DISTINCT filer, year, true AS in_train FROM filers WHERE split = 'train') USING (filer, year)
GROUP BY ALL
