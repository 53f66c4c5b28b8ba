"""Readers and writers: text lines, keyed lines, CSV exports, Parquet tables."""

from lineworks.sources.files import (
    name_fields,
    read_delimited,
    read_documents,
    read_key_value,
    read_lines,
    read_table,
    write_key_value,
    write_lines,
    write_table,
)

__all__ = [
    "name_fields",
    "read_delimited",
    "read_documents",
    "read_key_value",
    "read_lines",
    "read_table",
    "write_key_value",
    "write_lines",
    "write_table",
]
