"""Schemas, readers, the stored report table and progress records."""

from shelfwise.sources import progress, readers, report_table, schemas, storage

__all__ = ["progress", "readers", "report_table", "schemas", "storage"]
