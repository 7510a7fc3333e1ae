"""Statistical models for planning enrolment, collection and storage."""
