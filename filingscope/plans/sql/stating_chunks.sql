-- uses: numbered_chunks, resolve_filings, label_forms, latest_replies, reply_forms
WITH wanted AS (
    SELECT DISTINCT filing_id, form FROM resolve_filings JOIN (
        SELECT company, year, form FROM label_forms
        UNION SELECT company, year, form FROM latest_replies JOIN reply_forms USING (reply_id)
    ) USING (company, year)
), pieces AS (
    SELECT DISTINCT filing_id, input_pos, chunk_id, rtrim(unnest(string_split(text, ' ')), '.,;:') AS piece
    FROM numbered_chunks
), piece_forms AS (
    SELECT piece, @canonical_form(piece) AS form FROM (SELECT DISTINCT piece FROM pieces)
)
SELECT filing_id, form, input_pos, chunk_id FROM pieces JOIN piece_forms USING (piece) WHERE form[1] = 'n'
UNION
SELECT filing_id, form, input_pos, chunk_id FROM wanted JOIN numbered_chunks USING (filing_id)
WHERE @form_text(form) <> '' AND contains(replace(replace(lowered, ',', ''), '$', ''), form[2:])
