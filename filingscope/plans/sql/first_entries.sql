SELECT upper(ticker) AS ticker, entry_pos, @padded(cik_str) AS cik,
       coalesce(nullif(ltrim(cik_str, '0'), ''), '0') AS cik_unpadded, title
FROM ticker_directory d
WHERE d.ticker IS NOT NULL AND cik_str IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY upper(d.ticker) ORDER BY entry_pos) = 1
