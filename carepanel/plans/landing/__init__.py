"""Discover, download and parse publication files."""
