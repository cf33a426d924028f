"""Persisted tables that are updated incrementally without reprocessing earlier input."""
