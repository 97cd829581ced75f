"""Readers and sinks."""

from clickscope.sources.jdbc import read_sql_table, write_jdbc
from clickscope.sources.sinks import append_rows, export_report, write_new_version
from clickscope.sources.tables import (
    load_tracking,
    read_id_list,
    read_id_lists,
    read_table,
    read_with_schema,
    table_location,
)

__all__ = [
    "append_rows",
    "export_report",
    "load_tracking",
    "read_id_list",
    "read_id_lists",
    "read_sql_table",
    "read_table",
    "read_with_schema",
    "table_location",
    "write_jdbc",
    "write_new_version",
]
