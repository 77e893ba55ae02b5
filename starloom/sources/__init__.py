"""Sources and sinks: declared schemas, extract readers, CSV input and table writers."""

from starloom.sources.csv import read_source_csv
from starloom.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS, conform_schema
from starloom.sources.tables import (
    add_load_timestamp,
    append_rows,
    delete_where,
    full_refresh,
    publish_view,
    read_extract,
    read_table,
    retype_column,
    table_path,
)

__all__ = [
    "BRONZE_SCHEMAS",
    "SILVER_SCHEMAS",
    "add_load_timestamp",
    "append_rows",
    "conform_schema",
    "delete_where",
    "full_refresh",
    "publish_view",
    "read_extract",
    "read_source_csv",
    "read_table",
    "retype_column",
    "table_path",
]
