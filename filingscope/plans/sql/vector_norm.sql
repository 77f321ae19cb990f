-- A vector's Euclidean length.
sqrt(list_sum(list_transform(<1>, lambda element: element::DOUBLE * element::DOUBLE)))
