"""Audits of the source data and the results of incremental loads."""
