"""Validation and ingestion of CSV files and workbooks delivered by external sites."""
