"""Readers and writers: Parquet tables, the XML record scan, rank text lines and XML files."""
