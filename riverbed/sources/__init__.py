"""Readers for tables, folders of files and message topics."""

from riverbed.sources.tables import read_table

__all__ = ["read_table"]
