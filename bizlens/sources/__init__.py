"""Table schemas, readers and copy-on-write writers."""

from bizlens.sources.sinks import materialize, new_location, pin, write_table
from bizlens.sources.tables import SCHEMAS, read_stream, read_table, table_path

__all__ = ["SCHEMAS", "materialize", "new_location", "pin", "read_stream", "read_table",
           "table_path", "write_table"]
