import datetime as dt
from flowlane.sources import  stream_table
from flowlane.streaming.sinks import append_to_table


def run_to_table(spark, stream, tmp_path):
    out = str(tmp_path / "out")
    append_to_table(stream, out, str(tmp_path / "cp"))
    return spark.read.parquet(out)


def test_stream_table_reads_a_single_file_or_a_folder(spark, tmp_path, data_root):
    single = stream_table(spark, f"{data_root}/sf0.001/bands.parquet")
    assert run_to_table(spark, single, tmp_path).count() == 3000
    spark.range(5).write.parquet(str(tmp_path / "folder"))
    folder = stream_table(spark, str(tmp_path / "folder"))
    assert run_to_table(spark, folder, tmp_path / "second").count() == 5


def test_inferred_scan_gives_one_row_per_line(spark, tmp_path):
    # Documents made up for the test: whole ones, wrong types and broken lines.
    from flowlane.plans.members import scan_member_json

    texts = ['{"name":"Ada","age":1.50}', '{"name":7,"city":"No 7, \\"B\\" -2","age":"x"}', "",
             '[{"name":"a"},{"name":"b"}]', '{"name":"a"} rest', '{"name":"a"', "{}"]
    path = str(tmp_path / "json")
    spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1).write.text(path)
    got = [tuple(r) for r in scan_member_json(spark, path).collect()]
    assert sorted(got, key=str) == sorted([
        (None, "1.50", None, "Ada"), (None, "x", 'No 7, "B" -2', None), (None,) * 4,
        *[(t, None, None, None) for t in texts[2:6]]], key=str)
