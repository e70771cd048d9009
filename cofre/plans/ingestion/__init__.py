"""Ingestion of source tables into the landing and raw layers, with load logging."""
