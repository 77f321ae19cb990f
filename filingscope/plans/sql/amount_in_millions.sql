-- What a figure means once its unit is applied and brackets are read as a minus; null if it is no figure.
list_transform(
    [@canonical_form(<1>)],
    lambda shape: coalesce(
        @form_number(shape),
        list_transform([regexp_extract(shape, '^t\((.*)\)$', 1)], lambda inside: -@spelled_number(inside))[1]
    )
)[1] * CASE lower(regexp_extract(@stripped(<1>), '(?i)(million|billion|thousand|mn|bn)([^\p{L}\p{N}_\n].*)?$', 1))
    WHEN 'billion' THEN 1000 WHEN 'bn' THEN 1000 WHEN 'thousand' THEN 0.001 ELSE 1 END
