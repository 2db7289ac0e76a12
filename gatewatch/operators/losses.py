"""Messages that were sent but never landed.

A Kafka partition numbers its messages without holes, so an offset that no
landed row has is a lost message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets looked at by one task; a partition is cut into stretches of this length.
STRETCH = 1 << 20


def _missing_before(previous: str, offset: str) -> list:
    """Length and start of the gap between two landed offsets, and the gap to compare by:
    the longest first, then the lowest."""
    length = F.coalesce(F.col(offset) - F.col(previous) - 1, F.lit(0))
    gap = F.when(length > 0, F.struct(length.alias("length"), (-F.col(previous) - 1).alias("start")))
    return [length.alias("length"), gap.alias("gap")]


def lost_message_report(access_logs: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per partition: its offsets, those missing between them and redeliveries.

    Every landed row counts, valid or not. Gaps are found inside stretches of
    offsets first; the gaps between stretches then need only one row per
    stretch, so a partition with most of the messages is still shared between
    tasks.
    """
    offset = F.col("kafka_offset")
    landed = (access_logs.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("stretch", offset - F.pmod(offset, F.lit(stretch))))
    inside = Window.partitionBy("kafka_partition", "stretch").orderBy("kafka_offset")
    stretches = (landed.withColumn("previous", F.lag("kafka_offset").over(inside))
                 .select("*", *_missing_before("previous", "kafka_offset"))
                 .groupBy("kafka_partition", "stretch")
                 .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"),
                      F.count(F.lit(1)).alias("messages"), F.sum("length").alias("missing"),
                      F.count("gap").alias("gaps"), F.max("gap").alias("longest"),
                      F.sum(F.col("copies") - 1).alias("redelivered")))
    between = Window.partitionBy("kafka_partition").orderBy("stretch")
    return (stretches.withColumn("previous", F.lag("last").over(between))
            .select("*", *_missing_before("previous", "first"))
            .groupBy("kafka_partition")
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                 F.sum("messages").alias("messages"),
                 F.sum(F.col("missing") + F.col("length")).alias("missing"),
                 (F.sum("gaps") + F.count("gap")).alias("gaps"),
                 F.greatest(F.max("longest"), F.max("gap")).alias("longest"),
                 F.sum("redelivered").alias("redelivered"))
            .select("kafka_partition", "first_offset", "last_offset", "messages", "missing", "gaps",
                    F.coalesce("longest.length", F.lit(0)).cast("bigint").alias("longest_gap"),
                    (-F.col("longest.start")).alias("longest_gap_start"), "redelivered"))


# Reference SQL (DuckDB).
LOST_MESSAGE_REPORT_SQL = """
WITH landed AS (SELECT kafka_partition, kafka_offset, count(*) AS copies FROM access_logs GROUP BY ALL),
steps AS (SELECT *, lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS previous
          FROM landed),
gaps AS (SELECT *, coalesce(kafka_offset - previous - 1, 0) AS length FROM steps)
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(*) AS messages, CAST(sum(length) AS BIGINT) AS missing,
       count(*) FILTER (WHERE length > 0) AS gaps, CAST(max(length) AS BIGINT) AS longest_gap,
       first(previous + 1 ORDER BY length DESC, previous) FILTER (WHERE length > 0) AS longest_gap_start,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered
FROM gaps GROUP BY kafka_partition
"""
