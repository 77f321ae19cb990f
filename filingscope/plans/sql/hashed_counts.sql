-- The token counts of a text in a number of buckets that divides 256.
list_transform(
    [list_transform(regexp_extract_all(lower(<1>), '[a-z0-9]+'), lambda token: ('0x' || md5(token)[1:2])::INT % <2>)],
    lambda buckets: list_transform(range(<2>), lambda slot: len(list_filter(buckets, lambda hit: hit = slot))::INT)
)[1]
