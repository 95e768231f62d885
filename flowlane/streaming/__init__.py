"""Running streaming queries and delivering their results."""

from flowlane.streaming.runner import run_stream
from flowlane.streaming.sinks import (
    BatchAppendTable,
    KeyedTable,
    RowWriter,
    append_to_table,
    publish_messages,
    replace_table_each_batch,
    write_batches_by_time,
    write_each_batch,
)

__all__ = [
    "BatchAppendTable",
    "KeyedTable",
    "RowWriter",
    "append_to_table",
    "publish_messages",
    "replace_table_each_batch",
    "run_stream",
    "write_batches_by_time",
    "write_each_batch",
]
