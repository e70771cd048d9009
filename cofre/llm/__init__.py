"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Each module defines one DataFrame operator and the job that applies it to a folder of tables.
Nothing else in the library depends on this package.
"""
