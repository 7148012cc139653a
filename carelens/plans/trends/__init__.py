"""Bed usage trends over the full history: COVID waves, ICU strain and capacity."""
