"""Shared synthetic data builders and comparison helpers for tests."""
