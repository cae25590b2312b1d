"""Schemas for the four datasets, and their cleaning rules as DataFrame transformations."""
