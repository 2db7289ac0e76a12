"""Readers for stored tables and for live message streams."""

from gatewatch.sources.tables import read_table

__all__ = ["read_table"]
