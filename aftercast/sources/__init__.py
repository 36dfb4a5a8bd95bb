"""Readers that load stored tables and source files as typed DataFrames."""

from aftercast.sources.tables import (
    CatalogTables,
    FolderTables,
    FrameTables,
    JdbcTables,
    Tables,
)

__all__ = ["CatalogTables", "FolderTables", "FrameTables", "JdbcTables", "Tables"]
