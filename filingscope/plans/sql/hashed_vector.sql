-- The offline embedder's token counts.
@hashed_counts(<1>, 64)
