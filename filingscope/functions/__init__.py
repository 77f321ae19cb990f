"""Column expressions for text, identifiers, values, vectors, prompts and replies."""
