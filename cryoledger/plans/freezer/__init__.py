"""Freezer inventory, storage layout and specimen handling."""
