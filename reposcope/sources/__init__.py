"""Table sources with declared schemas, and parquet table sinks."""

from reposcope.sources.tables import SCHEMAS, read_table, read_raw
from reposcope.sources.store import write_table

__all__ = ["SCHEMAS", "read_table", "read_raw", "write_table"]
