-- The number that a bare text spells, or null.
CASE WHEN regexp_full_match(
    <1>, '(?i)[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?|inf(inity)?)'
) THEN coalesce(nullif(try_cast(replace(<1>, '_', '') AS DOUBLE), 0), 0) END
