"""Data quality checks for the feeds, the stored tables and the report."""
