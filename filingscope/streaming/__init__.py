"""Structured Streaming jobs that update indexes, extractions and scores as rows arrive."""
