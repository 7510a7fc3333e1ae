"""Cohorts and catalogues for researchers."""
