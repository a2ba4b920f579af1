"""Readers for the raw tables and for landed files, and the sink for stored tables."""
