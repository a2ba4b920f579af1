"""Patient waiting times and treatment volumes."""
