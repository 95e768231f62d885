from flowlane.plans import bands

PLAYERS = "band bigint, guitars array<bigint>, id bigint, name string"
BANDS = "hometown string, id bigint, name string, year bigint"


def band_tables(tables):
    tables("bands", [(f"town{i}", i, f"band{i}", 1990 + i) for i in (0, 1, 3, 4, 5, 6)]
           + [(None, 7, "band0", None)], BANDS)
    return tables("guitar_players", [(0, [1, 2], 10, "Ann"), (1, [], 11, "Bo"),
                                     (2, None, 12, "Cy"), (3, [4, 4], 13, "Di"),
                                     (None, [5], 14, "Ed"), (1, [6], 15, "Fa")], PLAYERS)


def test_inner_joins_agree_for_tables_and_streams(spark, tables):
    data = band_tables(tables)
    expected = {(10, 0), (11, 1), (13, 3), (15, 1)}
    for job in (bands.players_bands_static_join, bands.players_stream_bands_join,
                bands.players_bands_stream_join):
        assert {(r.player_id, r.band) for r in job(spark, data).collect()} == expected


def test_outer_semi_and_anti_joins_partition_the_players(spark, tables):
    data = band_tables(tables)
    left = bands.players_left_bands(spark, data).collect()
    semi = {r.player_id for r in bands.players_in_known_bands(spark, data).collect()}
    anti = {r.player_id for r in bands.players_without_band(spark, data).collect()}
    assert len(left) == 6
    assert {r.player_id for r in left if r.band_name is None} == {12, 14}
    assert semi == {10, 11, 13, 15} and anti == {12, 14} and not semi & anti


def test_band_counts_are_per_band_id(spark, tables):
    data = band_tables(tables)
    got = {(r.band, r.band_name, r.players) for r in bands.band_player_counts(spark, data)
           .collect()}
    assert got == {(0, "band0", 1), (1, "band1", 2), (3, "band3", 1)}


def test_guitars_explode_with_positions(spark, tables):
    data = band_tables(tables)
    got = sorted(tuple(r) for r in bands.player_guitars(spark, data).collect())
    assert got == [(10, 0, 1), (10, 1, 2), (13, 0, 4), (13, 1, 4), (14, 0, 5), (15, 0, 6)]


def test_stream_stream_join_matches_rows_arriving_in_different_batches(spark, tmp_path):
    from flowlane.operators.joins import players_with_bands
    from flowlane.streaming.sinks import append_to_table

    players_dir, bands_dir = tmp_path / "players", tmp_path / "bands"
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "cp")

    def add(folder, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(folder))

    add(players_dir, [(1, [1], 10, "Ann"), (2, [2], 11, "Bo")], PLAYERS)
    add(bands_dir, [("x", 9, "other", 2000)], BANDS)

    def run():
        p = spark.readStream.schema(PLAYERS).parquet(str(players_dir))
        b = spark.readStream.schema(BANDS).parquet(str(bands_dir))
        append_to_table(players_with_bands(p, b), out, checkpoint)

    run()
    add(bands_dir, [("y", 1, "first", 2001), ("z", 2, "second", 2002)], BANDS)
    run()
    add(players_dir, [(2, [3], 12, "Cy")], PLAYERS)
    run()
    got = sorted((r.player_id, r.band_name) for r in spark.read.parquet(out).collect())
    assert got == [(10, "first"), (11, "second"), (12, "second")]
