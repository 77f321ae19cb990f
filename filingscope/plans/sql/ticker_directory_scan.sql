WITH documents AS (
    SELECT download_id, body FROM directory_downloads WHERE try(json_type(body)) = 'OBJECT'
), entries AS (
    SELECT download_id, unnest(members) AS entry, generate_subscripts(members, 1) - 1 AS entry_pos
    FROM (SELECT download_id, try(json_extract(body, '$.*')) AS members FROM documents)
), fields AS (
    SELECT download_id, entry_pos, entry ->> 'cik_str' AS cik_str,
           if(json_type(entry, '$.ticker') = 'VARCHAR', entry ->> 'ticker', NULL) AS ticker,
           if(json_type(entry, '$.title') = 'VARCHAR', entry ->> 'title', NULL) AS title
    FROM entries
)
SELECT download_id, entry_pos::INT AS entry_pos, ticker, @padded(cik_str) AS cik, title
FROM fields WHERE ticker <> '' AND regexp_full_match(cik_str, '[0-9]+')
