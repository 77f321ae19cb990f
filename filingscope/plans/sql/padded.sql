-- A filer number of at least ten characters.
CASE WHEN length(<1>) < 10 THEN lpad(<1>, 10, '0') ELSE <1> END
