"""Readers and writers: delimited text, JSON lines, columnar tables, catalog, JDBC."""

from tarmac.sources.json import (
    json_fields_as_text,
    read_json,
    split_corrupt_records,
)
from tarmac.sources.tables import (
    compact_table,
    describe_schema,
    files_for_bytes,
    list_tables,
    overwrite_table,
    read_table,
    register_table,
    table_detail,
    write_csv,
    write_repartitioned,
    write_table,
)
from tarmac.sources.text import read_delimited, read_lines
from tarmac.sources.views import query_views

__all__ = [
    "describe_schema",
    "files_for_bytes",
    "json_fields_as_text",
    "list_tables",
    "overwrite_table",
    "read_delimited",
    "read_json",
    "query_views",
    "read_lines",
    "read_table",
    "split_corrupt_records",
    "write_csv",
    "write_table",
]
