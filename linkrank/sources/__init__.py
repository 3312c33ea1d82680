"""Readers and writers: text dumps, edge tables and folders of Parquet tables."""

from linkrank.sources.files import (
    EDGE_SCHEMA,
    read_edges,
    read_table,
    write_edges,
    write_lines,
)

__all__ = ["EDGE_SCHEMA", "read_edges", "read_table", "write_edges", "write_lines"]
