"""Prepare patient lists for scheduled clinic visits."""
