"""Readers: named tables with declared schemas, and listings of landed files."""

from custody_analytics.sources.tables import Tables, scan_table

__all__ = ["Tables", "scan_table"]
