"""Event-time windows, leaderboards and top-k per window.

Windows are half-open and aligned to the Unix epoch in UTC. On a stream the
aggregations use Spark's ``window()`` (kept in state across batches). On a table,
sliding windows are built from per-slide partial sums, so each row is aggregated
once instead of once per window it falls in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time


def _interval(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def window_sums(df: DataFrame, time_col: str, value_col: str, total_col: str,
                length_s: int, slide_s: int | None = None, keys: Sequence[str] = (),
                extra: Sequence[Column] = ()) -> DataFrame:
    """Sum ``value_col`` per time window (and ``keys``).

    Rows with a NULL time fall in no window. The sum is BIGINT for integer input and
    NULL when every value in the group is NULL. ``extra`` adds aggregates (tumbling
    windows only). Output: window_start, window_end, keys, total_col, extra.

    On a table, sliding windows are summed per slide first and the slide sums are
    then added up per window (see ``slide_sums``); a stream with sliding windows
    expands each row into its windows inside the partial aggregate.
    """
    slide_s = slide_s or length_s
    if df.isStreaming or extra or slide_s == length_s:
        w = F.window(time_col, _interval(length_s), _interval(slide_s))
        grouped = df.groupBy(w.alias("w"), *keys).agg(F.sum(value_col).alias(total_col), *extra)
        return grouped.select(F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"),
                              *[c for c in grouped.columns if c != "w"])
    partials = slide_sums(df, time_col, value_col, slide_s, keys)
    return windows_from_slide_sums(partials, total_col, length_s, slide_s, keys)


def slide_sums(df: DataFrame, time_col: str, value_col: str, slide_s: int,
               keys: Sequence[str] = ()) -> DataFrame:
    """Partial sums per epoch-aligned slide (``slide_start``, keys, ``part``).

    On a stream this is the state to keep for sliding windows: one row per slide and
    key instead of one per window and key, and each input row is aggregated once.
    """
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(floor_time(time_col, slide_s).alias("slide_start"), *keys)
            .agg(F.sum(value_col).alias("part")))


def windows_from_slide_sums(partials: DataFrame, total_col: str, length_s: int, slide_s: int,
                            keys: Sequence[str] = ()) -> DataFrame:
    """Sliding-window sums from ``slide_sums`` output: a slide starting at s lies in
    the windows starting at s - k * slide for k < length / slide."""
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    steps = F.explode(F.sequence(F.lit(0), F.lit(length_s // slide_s - 1))).alias("k")
    start = F.timestamp_micros(F.unix_micros("slide_start")
                               - F.col("k") * F.lit(slide_s * 1_000_000))
    expanded = (partials.select("slide_start", *keys, "part", steps)
                .select(start.alias("window_start"), *keys, "part"))
    return (expanded.groupBy("window_start", *keys)
            .agg(F.sum("part").alias(total_col))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start")
                                       + F.lit(length_s * 1_000_000)).alias("window_end"),
                    *keys, total_col))


def leaderboard_order(total_col: str) -> list[Column]:
    """Window start ascending, then total descending with NULL last."""
    return [F.col("window_start").asc(), F.col(total_col).desc_nulls_last()]


def top_per_window(df: DataFrame, total_col: str, k: int = 1,
                   rank_col: str | None = None) -> DataFrame:
    """Rows whose ``total_col`` ranks within the top ``k`` of their window.

    Rank is 1 + the number of rows of the window with a strictly larger total, so
    ties share a rank and may give more than ``k`` rows. NULL totals are not ranked.
    Each window's group holds one row per key in it, so groups stay small however
    many input rows fed them.
    """
    ranked = (df.where(F.col(total_col).isNotNull())
              .withColumn("_rank", F.rank().over(
                  Window.partitionBy("window_start").orderBy(F.col(total_col).desc()))))
    kept = ranked.where(F.col("_rank") <= k)
    if rank_col:
        return kept.withColumn(rank_col, F.col("_rank").cast("int")).drop("_rank")
    return kept.drop("_rank")


def session_parts(df: DataFrame, key: str, time_col: str, gap_s: int,
                  totals: dict[str, Column]) -> DataFrame:
    """Partial sessions: per ``key`` and stretch of ``gap_s`` seconds, the first and last
    event and the aggregates ``totals``.

    Two events of one stretch are never further apart than the gap, so they share a session.
    A very active key thus shrinks to a row per stretch before anything is shuffled.
    """
    known = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    return known.groupBy(key, floor_time(time_col, gap_s).alias("stretch")).agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
        *[total.alias(name) for name, total in totals.items()])


def merge_sessions(parts: DataFrame, key: str, gap_s: int, totals: Sequence[str]) -> DataFrame:
    """Sessions of the partial ones: a session ends where more than ``gap_s`` seconds pass
    without an event. ``totals`` are added up, NULLs skipped."""
    def joined(df: DataFrame, by: str) -> DataFrame:
        return df.groupBy(key, by).agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in totals])

    by_time = Window.partitionBy(key).orderBy("stretch")
    idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(by_time))
    starts = F.coalesce((idle > gap_s * 1_000_000).cast("int"), F.lit(1))
    numbered = joined(parts, "stretch").withColumn("starts", starts).withColumn(
        "session", F.sum("starts").over(by_time))
    return joined(numbered, "session").drop("session")


def with_neighbour(df: DataFrame, keys: Sequence[str], time_col: str, value: Column, name: str,
                   slice_s: int, ahead: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the same keys' row just before, or with ``ahead`` just
    after, in time; NULL where there is none.

    Keys and times must not be NULL, and their combinations distinct. Rows are sorted per
    slice of ``slice_s`` seconds, so a key with very many rows is spread over many tasks; only
    one row per slice is needed to connect them.
    """
    step, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    valued = df.withColumn("_value", value).withColumn("_slice", floor_time(time_col, slice_s))
    edges = valued.groupBy(*keys, "_slice").agg(edge("_value", time_col).alias("_edge"))
    beyond = edges.select(*keys, "_slice", step("_edge").over(
        Window.partitionBy(*keys).orderBy("_slice")).alias("_beyond"))
    within = step("_value").over(Window.partitionBy(*keys, "_slice").orderBy(time_col))
    return valued.join(beyond, [*keys, "_slice"]).select(
        *df.columns, F.coalesce(within, F.col("_beyond")).alias(name))
