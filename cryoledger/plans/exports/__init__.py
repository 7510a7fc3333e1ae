"""The four full registry exports, cast to the types declared in their data dictionaries."""
