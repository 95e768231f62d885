"""Start streaming queries with a checkpoint and a trigger.

Every query gets its own checkpoint folder, so a restarted query resumes after the
last batch it committed: input already delivered is not read again. The default
trigger, ``availableNow``, processes everything present and stops, which suits
catch-up and backfill runs; pass ``processingTime`` or ``continuous`` for jobs that
keep running, or start any job inside ``keep_running``.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CATCH_UP = {"availableNow": True}
# Judge late rows by the watermark of all earlier batches (not the one before those),
# the rule for streams with one stateful operator that must drop late rows promptly.
STRICT_WATERMARKS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


_running: ContextVar[tuple[dict, list[StreamingQuery]] | None] = ContextVar("running", default=None)


@contextmanager
def keep_running(trigger: dict) -> Iterator[list[StreamingQuery]]:
    """Keep the streams of all jobs started inside running, with ``trigger``.

    Yields the list of their queries, in the order they start. A job returns its result as
    soon as each of its streams has finished a first batch; the streams go on until the end
    of the block, which stops them. A failed stream raises there, or in the job itself.
    """
    queries: list[StreamingQuery] = []
    token = _running.set((trigger, queries))
    try:
        yield queries
        for query in queries:
            if query.exception():
                raise query.exception()
    finally:
        _running.reset(token)
        for query in queries:
            query.stop()


def run_stream(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
               query_name: str | None = None, wait: bool | None = None,
               state_partitions: int | None = None,
               settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint`` and ``trigger``.

    Bounded triggers (``availableNow``, ``once``) are waited for by default and
    re-raise the query's failure; unbounded ones return the running query.

    A stateful query fixes its number of state partitions when its checkpoint is
    created: ``state_partitions`` if given, else the session's shuffle partitions. A resumed
    query keeps the number in its checkpoint. ``settings`` are further session settings for
    this query. A query copies the session's settings when it starts, so they are only
    changed for that moment.
    """
    kept = _running.get() if trigger is None else None
    trigger = kept[0] if kept else trigger or CATCH_UP
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if query_name:
        w = w.queryName(query_name)
    spark = SparkSession.getActiveSession()
    overrides = dict(settings or {})
    if state_partitions:
        overrides[SHUFFLE_PARTITIONS] = str(state_partitions)
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        query = w.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    bounded = bool(trigger.get("availableNow") or trigger.get("once"))
    if kept:
        kept[1].append(query)
        while query.isActive and not query.lastProgress:
            time.sleep(0.05)
        if query.exception():
            raise query.exception()
    elif wait if wait is not None else bounded:
        query.awaitTermination()
    return query
