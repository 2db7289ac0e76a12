"""Per-batch tables: ``<root>/<name>/batch_id=<n>/``.

A micro-batch writes its results and its share of the job's state into its
own folder, overwriting it when the batch is replayed after a restart. A
batch reads state only from earlier batch ids, so a replay sees exactly what
the first attempt saw. Readers take the union of all batch folders.

What a job still needs from earlier batches is carried on: each batch writes
the whole state it leaves, and the next one reads only that. So a batch reads
as much after a year as after an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.session import path_exists

BATCH = "batch_id"
HOUR = "arrival_hour"


def _hour() -> Column:
    """Hour of a message's broker time."""
    return F.coalesce(F.floor(F.unix_micros("kafka_ts") / 3_600_000_000), F.lit(0)).cast("long").alias(HOUR)


class BatchTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._left: dict[str, set[int]] = {}  # batches whose state this object wrote

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH}={batch_id}")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Rows of every batch (or every batch before ``before``), with ``batch_id``."""
        full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        path = self.path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        return df if before is None else df.where(F.col(BATCH) < before)

    def unseen(self, batch: DataFrame, key: list[str], batch_id: int) -> DataFrame:
        """One row per message of ``batch`` that no earlier batch has had.

        Copies of a message carry its original broker time, so the keys of all
        messages are kept by hour of that time, and a batch reads only the
        hours it has rows of. A message is never dropped for being old.
        """
        hour = _hour()
        hours = [r[0] for r in batch.select(hour).distinct().collect()]
        schema = T.StructType([batch.schema[k] for k in key])
        seen = self.read_parts("seen", schema, HOUR, hours)
        keys = batch.select(*key, hour).dropDuplicates(key).join(seen.where(F.col(BATCH) < batch_id), [*key, HOUR], "left_anti")
        self.write_parts("seen", keys, HOUR, batch_id)
        new = self.read_parts("seen", schema, HOUR, hours).where(F.col(BATCH) == batch_id)
        return batch.dropDuplicates(key).join(new, key, "left_semi")

    def not_seen_before(self, batch: DataFrame, key: list[str], batch_id: int, newest: int | None) -> DataFrame:
        """Rows of ``batch`` whose message no earlier batch has had; copies within it stay.

        ``newest`` is the greatest broker time of earlier batches in epoch ms. Copies
        carry the original time, so only messages up to it are compared with earlier
        keys. Those that came again are few, and the rows are compared with them alone.
        """
        self.write_parts("seen", batch.select(*key, _hour()), HOUR, batch_id)
        if newest is None:
            return batch
        known = F.col("kafka_ts").isNull() | (F.col("kafka_ts") < F.timestamp_millis(F.lit(newest + 1)))
        old = batch.where(known).select(*key, _hour())
        hours = [r[0] for r in old.select(HOUR).distinct().collect()]
        if not hours:
            return batch
        seen = self.read_parts("seen", T.StructType([batch.schema[k] for k in key]), HOUR, hours)
        again = old.join(seen.where(F.col(BATCH) < batch_id), [*key, HOUR], "left_semi").select(*key)
        return batch.join(self.leave("seen_again", again, batch_id), key, "left_anti")

    def write_parts(self, name: str, df: DataFrame, part: str, batch_id: int) -> None:
        """Write a batch's rows into a folder for each value of ``part``."""
        (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(part, BATCH).parquet(self.path(name)))

    def read_parts(self, name: str, schema: T.StructType, part: str, values: list[int]) -> DataFrame:
        """Rows of the given values of ``part`` alone, with ``part`` and ``batch_id``."""
        full = T.StructType([*schema.fields, T.StructField(part, T.LongType()), T.StructField(BATCH, T.LongType())])
        paths = [path for path in (f"{self.path(name)}/{part}={value}" for value in values) if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path(name)).parquet(*paths)

    def state(self, name: str, schema: T.StructType, before: int) -> DataFrame:
        """What the newest batch before ``before`` left with ``leave``, or no rows."""
        ids = [i for i in self.committed_batches(name) if i < before]
        return self.read_batch(name, schema, ids[-1]) if ids else self.spark.createDataFrame([], schema)

    def leave(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the whole state that a batch leaves to the next one, and return it.

        State of more than one batch ago is removed, as far as this object
        wrote it: a batch that is run again needs the one before it.
        """
        self.write(name, df, batch_id)
        written = self._left.setdefault(name, set())
        for old in [i for i in written if i < batch_id - 1]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{BATCH}={old}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            written.remove(old)
        written.add(batch_id)
        return self.read_batch(name, df.schema, batch_id)

    def committed_batches(self, name: str) -> list[int]:
        """Batch ids of ``name`` whose write has committed (``_SUCCESS`` present).

        Another query may be writing a newer batch right now; its folder is
        skipped until the commit marker appears.
        """
        path = self.path(name)
        if not path_exists(self.spark, path):
            return []
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(jpath):
            folder = status.getPath().getName()
            if status.isDirectory() and folder.startswith(f"{BATCH}="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    ids.append(int(folder.split("=", 1)[1]))
        return sorted(ids)

    def read_batch(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{BATCH}={batch_id}")
