-- uses: resolve_filings
SELECT company, r.year, filing_id,
       if(length(section_1) > 80, left(section_1, 77) || '...', section_1) AS section_1,
       if(length(section_7) > 80, left(section_7, 77) || '...', section_7) AS section_7,
       if(length(section_7a) > 80, left(section_7a, 77) || '...', section_7a) AS section_7a,
       if(length(section_8) > 80, left(section_8, 77) || '...', section_8) AS section_8
FROM resolve_filings r JOIN filings USING (filing_id)
