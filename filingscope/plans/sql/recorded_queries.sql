SELECT variable, query_embedding::DOUBLE[] AS query_embedding
FROM variable_catalog WHERE @usable_vector(query_embedding)
