"""Insert-only ingestion of both feeds, with rejected records and audit counters."""
