"""Readers for source tables and for raw delimited and JSON Lines files."""
