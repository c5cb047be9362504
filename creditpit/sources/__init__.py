"""Sources and sinks: raw tables, CSV extracts and stored Parquet layers."""

from creditpit.sources.sinks import (
    stamp_ingestion,
    write_snapshots,
    write_snapshots_csv,
    write_table,
)
from creditpit.sources.tables import (
    read_csv_inferred,
    read_csv_raw,
    read_snapshot,
    read_source,
    read_sources,
    read_table,
    table_path,
    try_read_source,
)

__all__ = [
    "read_csv_inferred", "read_csv_raw", "read_snapshot", "read_source", "read_sources",
    "read_table", "stamp_ingestion", "table_path", "try_read_source", "write_snapshots",
    "write_snapshots_csv", "write_table",
]
