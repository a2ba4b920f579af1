"""Generic DataFrame operators with no publication-specific logic."""
