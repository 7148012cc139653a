"""Approximate aggregations that use mergeable sketches to avoid a full shuffle or sort."""
