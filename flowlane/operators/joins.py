"""Joins of streams with tables and with other streams.

Stream-table joins are stateless: each batch is joined on its own, and Spark picks
a broadcast join only when the table's measured size is under the broadcast
threshold (otherwise a shuffle join, with AQE splitting skewed keys). Stream-stream
joins keep both sides in state; with watermarks and a time bound the state of rows
that can no longer match is dropped and outer rows are emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlane.functions.time import floor_time

# Output names of guitar-player and band columns; both tables have id and name.
PLAYER_COLUMNS = {"id": "player_id", "name": "player_name", "guitars": "guitars",
                  "band": "band"}
BAND_COLUMNS = {"name": "band_name", "hometown": "hometown", "year": "year"}


def renamed(df: DataFrame, names: dict[str, str], extra: Sequence[str] = ()) -> DataFrame:
    """Select and rename columns (``names`` maps old to new), keeping ``extra``."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()], *extra)


def players_with_bands(players: DataFrame, bands: DataFrame, how: str = "inner",
                       salt_buckets: int = 1) -> DataFrame:
    """Join players to their band on ``player.band = band.id``.

    ``how`` is any Spark join type. A NULL band never matches. Semi and anti joins
    return only player columns; the others add band_name, hometown and year.

    With ``salt_buckets`` > 1 each player row is sent to one of that many buckets and
    each band is copied into all of them, so one band with a
    large share of the players is split over several tasks. Use it where Spark cannot
    split skew itself (stream-stream joins); the band side grows by that factor.
    """
    p = renamed(players, PLAYER_COLUMNS)
    b = renamed(bands, BAND_COLUMNS, extra=[F.col("id").alias("band_id")])
    cond = p["band"] == b["band_id"]
    if salt_buckets > 1:
        p, b = spread(p, "_salt", salt_buckets), replicate(b, "_band_salt", salt_buckets)
        cond = (p["band"] == b["band_id"]) & (p["_salt"] == b["_band_salt"])
    joined = p.join(b, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined.drop("_salt")
    return joined.drop("band_id", "_salt", "_band_salt")


def spread(df: DataFrame, salt_col: str, buckets: int, seed: int = 17) -> DataFrame:
    """Give each row one of ``buckets`` salt values at random, so even exact copies of
    a row are spread. The generator is seeded per input partition, so a re-run batch,
    which reads the same input in the same order, draws the same salts."""
    return df.withColumn(salt_col, F.floor(F.rand(seed) * buckets).cast("bigint"))


def replicate(df: DataFrame, salt_col: str, buckets: int) -> DataFrame:
    """Copy each row into every salt value 0 .. ``buckets`` - 1."""
    salts = F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))
    return df.withColumn(salt_col, F.explode(salts))


def interval_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, bound_seconds: int,
                       left_delay: str, right_delay: str, salt_buckets: int = 1,
                       ) -> DataFrame:
    """Left outer join of two streams on a key and |right_time - left_time| <= bound.

    Both sides get watermarks; state older than the bound plus the delay is dropped,
    and a left row without a match is emitted once the watermark passes it. Time is cut
    into slots as long as the bound: a left row belongs to its own slot, a right row to all
    slots that it can match, three or four. So a row only meets rows of its key from about
    the same time, and a key's rows are spread over many tasks. With ``salt_buckets`` > 1
    left rows are also spread over that many buckets and right rows copied into each, for
    keys that are hot within one slot (the right side's state grows by that factor).
    """
    width = max(1, int(bound_seconds))

    def slot(time: str, shift: int = 0) -> Column:
        return F.floor((F.unix_seconds(time) + F.lit(shift)) / width)

    # A second more on either side covers the fractions that whole seconds leave out.
    lw = left.withWatermark(left_time, left_delay).withColumn("_slot", slot(left_time))
    rw = right.withWatermark(right_time, right_delay).withColumn("_right_slot", F.explode(
        F.sequence(slot(right_time, -bound_seconds - 1), slot(right_time, bound_seconds + 1))))
    if salt_buckets > 1:
        lw, rw = spread(lw, "_salt", salt_buckets), replicate(rw, "_right_salt", salt_buckets)
    bound = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    cond: Column = ((lw[left_key] == rw[right_key]) & (lw["_slot"] == rw["_right_slot"])
                    & (rw[right_time] >= lw[left_time] - bound)
                    & (rw[right_time] <= lw[left_time] + bound))
    if salt_buckets > 1:
        cond = cond & (lw["_salt"] == rw["_right_salt"])
    return lw.join(rw, cond, "left_outer").drop("_slot", "_right_slot", "_salt", "_right_salt")


def last_before(left: DataFrame, right: DataFrame, key: str, time_col: str, right_time: str,
                right_columns: Sequence[str], within_s: int, slice_s: int = 3600) -> DataFrame:
    """Every row of ``left`` with the last row of ``right`` of the same ``key`` at or before
    its time, at most ``within_s`` seconds earlier; NULLs where there is none.

    Of several right rows at that time the greatest counts, by ``right_columns``. Both sides
    are merged in time order per key and slice of ``slice_s`` seconds, so a very active key
    is spread over many tasks. Each slice begins with the last right row of earlier slices,
    which is found among one row per key and slice.
    """
    found = F.struct(right_time, *right_columns)
    # Rows without key or time match nothing, and would all share one task.
    whole = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    rows = left.where(whole).select(
        key, F.col(time_col).alias("_at"), F.struct(*left.columns).alias("_left"), F.lit(None).cast(
            right.select(found.alias("x")).schema["x"].dataType).alias("_right"))
    marks = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, F.col(right_time).alias("_at"), F.lit(None).cast(
            left.select(F.struct(*left.columns).alias("x")).schema["x"].dataType).alias("_left"),
        found.alias("_right"))
    merged = rows.unionByName(marks).withColumn("_slice", floor_time("_at", slice_s))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy(key, "_slice").agg(F.max("_right").alias("_last")).select(
        key, "_slice", F.max("_last").over(earlier).alias("_right")).where(
        F.col("_right").isNotNull()).withColumn("_at", F.col(f"_right.{right_time}"))
    so_far = Window.partitionBy(key, "_slice").orderBy("_at", F.col("_left").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = merged.unionByName(carried, allowMissingColumns=True).withColumn(
        "_right", F.max("_right").over(so_far)).where(F.col("_left").isNotNull())
    near = F.unix_micros("_at") - F.unix_micros(f"_right.{right_time}") <= within_s * 1_000_000
    names = [right_time, *right_columns]
    result = matched.select("_left.*", *[F.when(near, F.col(f"_right.{name}")).alias(name) for name in names])
    return result.unionByName(left.where(~whole), allowMissingColumns=True)


def first_after(left: DataFrame, right: DataFrame, key: str, time_col: str, right_time: str,
                right_columns: Sequence[str], within_s: int, slice_s: int = 3600) -> DataFrame:
    """Every row of ``left`` with the first row of ``right`` of the same ``key`` later than its
    time, at most ``within_s`` seconds later; NULLs where there is none.

    This is ``last_before`` with time running backwards.
    """
    def backwards(c: str, less: int = 0) -> Column:
        return F.timestamp_micros(-F.unix_micros(c) - F.lit(less))

    # A microsecond less leaves out right rows at the very same time.
    found = last_before(left.withColumn("_backwards", backwards(time_col, 1)),
                        right.withColumn(right_time, backwards(right_time)),
                        key, "_backwards", right_time, right_columns, within_s + 1, slice_s)
    near = -F.unix_micros(right_time) - F.unix_micros(time_col) <= within_s * 1_000_000
    return found.select(*left.columns, F.when(near, backwards(right_time)).alias(right_time),
                        *[F.when(near, F.col(name)).alias(name) for name in right_columns])
