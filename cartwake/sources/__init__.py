"""Readers and writers: raw JSON folders, Parquet tables, published outputs and CSV."""
