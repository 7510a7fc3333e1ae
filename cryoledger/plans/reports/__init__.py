"""Enrolment and sample collection over time, as shown at the weekly meeting."""
