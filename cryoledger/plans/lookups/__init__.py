"""Specimen request lookups: resolve the requested patients and find their stored specimens."""
