"""Readers for tables and landed files."""

from ledgerlake.sources.tables import read_table

__all__ = ["read_table"]
