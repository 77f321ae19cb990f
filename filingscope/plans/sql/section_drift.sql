-- uses: filers, clean_sections
WITH sections AS (
    SELECT filer, year, section, words, @hashed_vector(text) AS vector
    FROM (SELECT filer, year, min(filing_id) AS filing_id FROM filers WHERE filer IS NOT NULL GROUP BY ALL)
    JOIN clean_sections USING (filing_id) WHERE kept
)
SELECT s.filer, s.year, s.section, p.year AS previous_year, @cosine(s.vector, p.vector) AS similarity,
       s.words - p.words AS word_change
FROM sections s ASOF JOIN sections p ON s.filer = p.filer AND s.section = p.section AND s.year > p.year
