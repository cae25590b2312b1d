"""Kerbstone cleans, integrates and warehouses registers of premises, terraces and licences on Spark."""

__version__ = "0.2.0"
