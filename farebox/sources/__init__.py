"""Readers of the warehouse's inputs and the warehouse's own catalog tables."""

from farebox.sources.tables import SourceTables, read_zip_snapshot_csv
from farebox.sources.warehouse import FACT, TABLES, Warehouse

__all__ = ["FACT", "TABLES", "SourceTables", "Warehouse", "read_zip_snapshot_csv"]
