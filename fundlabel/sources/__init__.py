"""Readers and writers: Parquet tables, raw CSV and workbook files, CSV exports."""
