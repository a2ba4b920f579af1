"""The organisation directory and organisation-to-area mappings."""
