"""Readers of the landed feeds and the table store the jobs write to."""

from transcripta.sources.tables import read_table, read_tables, scan_payloads
from transcripta.sources.store import TableStore

__all__ = ["read_table", "read_tables", "scan_payloads", "TableStore"]
