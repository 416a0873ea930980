"""Readers and writers for stored tables, CSV deliveries, databases and work folders."""
