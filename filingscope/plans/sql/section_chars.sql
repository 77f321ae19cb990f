-- The code points in all sections of a filing.
length(concat(
    <1>.section_1, <1>.section_1a, <1>.section_2, <1>.section_3, <1>.section_7, <1>.section_7a, <1>.section_8
))
