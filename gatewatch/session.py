"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# The most rows that one task should get from a shuffle.
TASK_ROWS = 500_000

# Settings the jobs rely on: UTC time, adaptive execution with skew handling,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "gatewatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so it must be a
    folder every executor can reach. On a cluster the setting is required. A
    single-machine session (``local`` master) without it gets a fresh folder
    of its own, since there every executor shares the machine's disk.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running")
        path = tempfile.mkdtemp(prefix="gatewatch-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files instead of computing ``df``
    again, also after an executor is lost. Its rows no longer count as
    partitioned by any key, so adaptive execution may split a hot key when the
    table is joined.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into enough partitions for about ``rows`` rows.

    A session has a fixed number of shuffle partitions, so the memory of a task
    grows with the input. Where that number gives tasks of more than
    ``TASK_ROWS`` rows, ``df`` gets more partitions; otherwise it is returned as
    it is. Grouping and windows over ``key`` then need no other shuffle.
    """
    partitions = -(-rows // TASK_ROWS)
    if partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")):
        return df
    return df.repartition(partitions, *key)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder in the shared checkpoint folder that no other call gets."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whatever store it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)
