import subprocess
import sys


def test_run_writes_the_result_table(tmp_path, data_root):
    out = tmp_path / "guitars"
    done = subprocess.run([sys.executable, "-m", "flowlane", "run", "player_guitars",
                           f"{data_root}/sf0.001", "--output", str(out),
                           "--master", "local[2]", "--conf",
                           "spark.sql.shuffle.partitions=4"], capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    assert pq.read_table(str(out)).num_rows > 0
