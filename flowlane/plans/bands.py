"""Guitar players and their bands: table, stream-table and stream-stream joins.

A player belongs to a band when ``player.band = band.id``; a NULL band never
matches. Output columns are renamed so both sides' ``id`` and ``name`` survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.operators.aggregates import count_by
from flowlane.operators.joins import players_with_bands
from flowlane.plans.common import job_paths
from flowlane.sources import schemas
from flowlane.sources.tables import read_table, stream_table, table_path
from flowlane.streaming.sinks import VersionedResult, append_to_table, write_each_batch


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, table_path(data_dir, "guitar_players")),
            read_table(spark, table_path(data_dir, "bands")))


# Players with their band (DuckDB, over tables guitar_players and bands).
PLAYERS_BANDS_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band,
       b.name AS band_name, b.hometown, b.year
FROM guitar_players p JOIN bands b ON p.band = b.id
"""

PLAYERS_LEFT_BANDS_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band,
       b.name AS band_name, b.hometown, b.year
FROM guitar_players p LEFT JOIN bands b ON p.band = b.id
"""

PLAYERS_IN_KNOWN_BANDS_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band
FROM guitar_players p WHERE p.band IN (SELECT id FROM bands)
"""

PLAYERS_WITHOUT_BAND_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.guitars, p.band
FROM guitar_players p
WHERE p.band IS NULL OR p.band NOT IN (SELECT id FROM bands WHERE id IS NOT NULL)
"""

BAND_PLAYER_COUNTS_SQL = """
SELECT b.id AS band, b.name AS band_name, b.hometown, count(*) AS players
FROM guitar_players p JOIN bands b ON p.band = b.id
GROUP BY b.id, b.name, b.hometown
"""

PLAYER_GUITARS_SQL = """
SELECT id AS player_id, CAST(pos - 1 AS INT) AS position, guitars[pos] AS guitar_id
FROM guitar_players, range(1, 1 + coalesce(len(guitars), 0)) r(pos)
"""


def players_bands_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players joined with their bands, both read as tables."""
    players, bands = _tables(spark, data_dir)
    return players_with_bands(players, bands, "inner")


def _stream_with_table(spark: SparkSession, data_dir: str, job: str, how: str,
                       output: str | None) -> DataFrame:
    paths = job_paths(spark, job, output)
    players = stream_table(spark, table_path(data_dir, "guitar_players"),
                           schema=schemas.GUITAR_PLAYERS)
    bands = read_table(spark, table_path(data_dir, "bands"))
    append_to_table(players_with_bands(players, bands, how), paths.result, paths.checkpoint)
    return spark.read.parquet(paths.result)


def players_stream_bands_join(spark: SparkSession, data_dir: str,
                              output: str | None = None) -> DataFrame:
    """A player stream enriched from the band table; each batch joins on its own."""
    return _stream_with_table(spark, data_dir, "players_stream_bands_join", "inner", output)


def players_left_bands(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Every streamed player, with band columns when the band is known."""
    return _stream_with_table(spark, data_dir, "players_left_bands", "left_outer", output)


def players_in_known_bands(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Streamed players whose band exists in the band table (semi join)."""
    return _stream_with_table(spark, data_dir, "players_in_known_bands", "left_semi", output)


def players_without_band(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """Streamed players whose band is NULL or unknown (anti join)."""
    return _stream_with_table(spark, data_dir, "players_without_band", "left_anti", output)


def players_bands_stream_join(spark: SparkSession, data_dir: str,
                              output: str | None = None, salt_buckets: int = 8) -> DataFrame:
    """Both tables as streams: each side waits in state for its match, so rows that
    arrive in different batches still meet; each match is emitted once. Players are
    salted over ``salt_buckets`` so a band with many players does not load one task."""
    paths = job_paths(spark, "players_bands_stream_join", output)
    players = stream_table(spark, table_path(data_dir, "guitar_players"),
                           schema=schemas.GUITAR_PLAYERS)
    bands = stream_table(spark, table_path(data_dir, "bands"), schema=schemas.BANDS)
    append_to_table(players_with_bands(players, bands, "inner", salt_buckets), paths.result,
                    paths.checkpoint)
    return spark.read.parquet(paths.result)


def band_player_counts(spark: SparkSession, data_dir: str,
                       output: str | None = None) -> DataFrame:
    """Running number of streamed players per known band.

    Players are counted per band id in streaming state first; each batch's counts
    (one row per band) are then joined to the band table, so the join sees counts,
    not player rows.
    """
    paths = job_paths(spark, "band_player_counts", output)
    players = stream_table(spark, table_path(data_dir, "guitar_players"),
                           schema=schemas.GUITAR_PLAYERS)
    bands = read_table(spark, table_path(data_dir, "bands"))
    counts = count_by(players.where(F.col("band").isNotNull()), ["band"], "players")

    def with_band(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(bands.select(F.col("id").alias("band"),
                                        F.col("name").alias("band_name"), "hometown"), "band")
        VersionedResult(spark, paths.result).publish(
            named.select("band", "band_name", "hometown", "players"), batch_id)

    write_each_batch(counts, paths.checkpoint, with_band, "complete")
    return VersionedResult(spark, paths.result).read()


def player_guitars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per guitar a player owns, with its 0-based position in the list."""
    players = read_table(spark, table_path(data_dir, "guitar_players"))
    return players.select(F.col("id").alias("player_id"),
                          F.posexplode("guitars").alias("position", "guitar_id")) \
        .select("player_id", F.col("position").cast("int"), "guitar_id")
