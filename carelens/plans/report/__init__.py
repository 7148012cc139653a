"""The hospital report: seven datasets over the 30 days up to an end date."""
