"""Tests for the corpus operators. All texts, conversations and vectors are synthetic."""
