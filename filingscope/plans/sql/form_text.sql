-- The text of a canonical form, or null.
CASE WHEN <1>[1] = 't' THEN <1>[2:] END
