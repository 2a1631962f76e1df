"""Readers for landed tables and raw API pages, and the staging writers."""

from revlens.sources.tables import LandingTables, read_table

__all__ = ["LandingTables", "read_table"]
