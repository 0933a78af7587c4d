"""Sources and sinks: declared schemas, readers, writers and table versions."""

from seedstack.sources.tables import (
    read_csv,
    read_jdbc_query,
    read_jdbc_table,
    read_source,
    read_sources,
    write_csv,
)

__all__ = [
    "read_csv",
    "read_jdbc_query",
    "read_jdbc_table",
    "read_source",
    "read_sources",
    "write_csv",
]
