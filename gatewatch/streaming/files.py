"""Following a folder of JSON-lines log files, for sites without a message broker.

Lines in files have no position or arrival time that could tell a copy from
another equal line, so every line counts. What keeps a restart from landing a
line twice is the micro-batch: Spark's checkpoint remembers which files belong
to it, and its rows replace those of an earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gatewatch.operators import lines
from gatewatch.streaming.lines import LANDED_SCHEMA
from gatewatch.streaming.state import BATCH, BatchTables

POSITION = [*lines.LINE_KEY, "kafka_ts"]
FILE_ROW_SCHEMA = T.StructType([f for f in LANDED_SCHEMA if f.name not in POSITION])
FILE_QUARANTINE_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("value", T.StringType())])


def follow_log_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files in ``folder``, those added later included.

    Only a line feed ends a line. Files must appear whole (write them
    elsewhere and move them in) and may be of any age.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(folder)


class LogFileStream:
    """``foreachBatch`` function landing typed rows and quarantining all other lines."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.tables = BatchTables(spark, state_root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        placed = batch.select("value", *(F.lit(None).cast(LANDED_SCHEMA[c].dataType).alias(c) for c in POSITION))
        classified = lines.classify_lines(placed).persist()
        try:
            self.tables.write("landed", lines.typed_rows(classified).drop(*POSITION), batch_id)
            self.tables.write("quarantine", lines.quarantine_rows(classified).drop(*POSITION), batch_id)
        finally:
            classified.unpersist()

    def start(self, text: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Follow ``text``; with ``available_now``, stop after the files that are there."""
        writer = text.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def landed(self) -> DataFrame:
        return self.tables.read("landed", FILE_ROW_SCHEMA).drop(BATCH)

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine", FILE_QUARANTINE_SCHEMA).drop(BATCH)
