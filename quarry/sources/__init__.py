"""Readers for the raw input tables and text sinks for job outputs."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
