"""Sources: stored tables read as tables or streams, file streams, message topics."""
from flowlane.sources.tables import read_table, stage_by_time, stream_table, table_path

__all__ = [
    "read_table",
    "stage_by_time",
    "stream_table",
    "table_path",
]
