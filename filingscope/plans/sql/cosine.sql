-- The cosine of two vectors; 0 if either is all zeros.
coalesce(list_dot_product(<1>::DOUBLE[], <2>::DOUBLE[]) / nullif(@vector_norm(<1>) * @vector_norm(<2>), 0), 0)
