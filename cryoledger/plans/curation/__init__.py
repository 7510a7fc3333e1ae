"""Jobs that clean the source tables and build the snapshots used by lookups and reports."""
