-- 'n' and the number, 't' and the text, or null for a spelling of "no value".
CASE WHEN lower(@stripped(<1>)) NOT IN ('', 'none', 'null') THEN list_transform(
    list_transform(
        [regexp_replace(@stripped(<1>), '(?i)(million|billion|thousand|mn|bn)([^\p{L}\p{N}_\n].*)?$|[,$]', '', 'g')],
        lambda cut: @stripped(cut)
    ),
    lambda bare: coalesce('n' || @spelled_number(bare), 't' || lower(bare))
)[1] END
