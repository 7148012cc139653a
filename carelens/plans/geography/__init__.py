"""Geospatial analysis of hospital locations and nearby capacity."""
