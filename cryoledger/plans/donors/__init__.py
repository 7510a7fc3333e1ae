"""Donor analytics: donation volumes, timing, retention and distinct donor counts."""
