"""Read tables, delivered files and databases, and publish results."""
