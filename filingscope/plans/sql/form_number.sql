-- The number of a canonical form, or null.
CASE WHEN <1>[1] = 'n' THEN try_cast(<1>[2:] AS DOUBLE) END
