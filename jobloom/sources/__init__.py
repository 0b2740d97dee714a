"""Readers and writers for Parquet tables, raw JSON envelopes and CSV files."""
