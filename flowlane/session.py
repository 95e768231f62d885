"""Session defaults and shared work folders.

Jobs keep checkpoints, staged inputs and result tables under the folder the cluster
names in ``spark.checkpoint.dir``. That folder must be on shared storage: executors
may be lost at any time, and a restarted query resumes from what is kept there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

APP_NAME = "flowlane"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Start (or reuse) a session with the settings the jobs expect.

    UTC session time keeps collected timestamps independent of the host; AQE
    coalesces small shuffles and splits skewed join partitions at run time.
    ``rocksdb_state`` keeps streaming state in RocksDB instead of the JVM heap, for
    state larger than executor memory.
    """
    builder = SparkSession.builder.appName(APP_NAME)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session. Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without ``spark.checkpoint.dir`` is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowlane-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: a new checkpoint means a fresh start."""
    return f"{checkpoint_root(spark)}/{APP_NAME}/{job}/{uuid.uuid4().hex}"
