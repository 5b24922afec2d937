"""Readers for Parquet tables, directories of text files and message topics."""
