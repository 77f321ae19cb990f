-- uses: current_vectors
SELECT vector_id, filing_id, input_pos, embedding::DOUBLE[] AS embedding FROM current_vectors WHERE live
