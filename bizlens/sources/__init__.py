"""Raw table readers, report-table writers and fixed catalogues."""

from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import (
    output_path,
    publish_table,
    read_stream,
    read_table,
    register_views,
    replace_table,
    table_path,
)

__all__ = [
    "SCHEMAS", "output_path", "publish_table", "read_stream", "read_table", "register_views", "replace_table", "table_path",
]
