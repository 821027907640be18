"""Readers for the project's tables, CSV corpora and raw feed messages."""
