"""Declared table schemas, typed readers and table writers."""

from sanatorio.sources.schema import SCHEMAS, TABLE_NAMES
from sanatorio.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "read_table"]
