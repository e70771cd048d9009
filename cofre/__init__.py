"""Cofre: Spark pipelines for retail banking data ingestion, modelling, validation and analytics."""
