"""Tables persisted between runs to avoid recomputing completed work."""
