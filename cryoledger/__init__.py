"""Biobank data jobs on Apache Spark: curation, lookups, reports, audits and streaming."""

__version__ = "0.1.0"
