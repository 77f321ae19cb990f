-- The distinct first groups of a pattern's matches in a context, in order.
list_transform(
    [coalesce(regexp_extract_all(<1>, <2>, 1), [])],
    lambda found: list_filter(found, lambda one, pos: list_position(found, one) = pos)
)[1]
