"""Readers for the plant tables, landing files and exclusion forms."""
