"""Late messages: arrival after their event-time window has closed.

Messages are replayed in arrival order (broker time, partition, offset). The
high-water mark of a message is the greatest event time among the messages
before it; the message is late when the last millisecond of its 15-second
window is at or below that mark minus the watermark delay.

The high-water mark is a running maximum over the whole stream. Computing it
with one ordered window would put every message in one task, so the stream is
cut into arrival-time blocks of roughly equal size and the maximum is scanned
in two levels:

1. block boundaries are approximate quantiles of the arrival time, so a busy
   second is split across blocks like any other stretch of traffic; a single
   timestamp that fills more than a block is cut further, by partition and
   stretch of offsets;
2. each block computes its own running maximum (one task per block);
3. the maximum of every earlier block comes from a prefix scan over one row
   per block, joined back on the block.

Blocks are a pure function of a message's place in the arrival order, so
recomputing a lost partition gives the same blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.time import TUMBLE_MS, window_last_ms
from gatewatch.operators.logs import LOG_COLUMNS, MESSAGE_KEY, VALID_CTE

WATERMARK_DELAY_MS = 1000
# The most rows a block should hold; larger inputs get more blocks.
BLOCK_ROWS = 10_000_000
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
LATE_COLUMNS = [c for c in LOG_COLUMNS if c != "event_time"] + ["window_ts", "high_water_ms"]


def default_blocks(valid: DataFrame) -> int:
    partitions = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 4 * partitions)


@dataclass(frozen=True)
class Blocks:
    """Where the arrival order is cut."""

    splits: list[float]  # arrival times in microseconds
    crowded: list[float]  # arrival times that fill more than a block
    offsets: int  # length of the stretches of offsets that those are cut into


def find_blocks(rows: DataFrame, blocks: int | None = None, boundary_source: DataFrame | None = None) -> Blocks:
    """Cut the arrival order into about equal blocks.

    Cuts are approximate quantiles of ``kafka_ts`` in ``boundary_source``
    (default: the rows themselves). They only decide how evenly work is
    spread, never a result, so a cheaper source with the same arrival pattern,
    such as the landed table before de-duplication, serves as well. The
    quantile error is a quarter of a block's share of the rows. A time that is
    a quantile more than once fills a block by itself.

    Without ``blocks`` there are some for every task, and more if they would
    hold over ``BLOCK_ROWS`` rows.
    """
    source = boundary_source if boundary_source is not None else rows

    def quantiles(n: int) -> tuple[list[float], int]:
        shares = [i / n for i in range(1, n)] or [0.5]
        found = source.agg(F.percentile_approx(_arrival_us(), shares, 4 * n).alias("cuts"),
                           F.count(F.lit(1)).alias("rows")).first()
        return found["cuts"] or [], found["rows"]

    count = blocks or default_blocks(rows)
    cuts, size = quantiles(count)
    if blocks is None and size > count * BLOCK_ROWS:
        count = -(-size // BLOCK_ROWS)
        cuts, size = quantiles(count)
    crowded = sorted({a for a, b in zip(cuts, cuts[1:]) if a == b})
    splits = sorted({*cuts, *(c + 1 for c in crowded)})
    return Blocks([float("-inf"), *splits, float("inf")], crowded, max(1, size // count))


def _arrival_us():
    """Broker time in microseconds as a double (exact below 2^53, i.e. for
    the next few centuries), the key blocks are cut on."""
    return F.unix_micros("kafka_ts").cast("double")


def with_block(rows: DataFrame, blocks: Blocks) -> DataFrame:
    """Add ``_block``, the block holding each row; blocks sort in arrival order."""
    with_us = rows.withColumn("_arrival_us", _arrival_us())
    if len(blocks.splits) < 3:
        dealt = with_us.withColumn("_stretch", F.lit(0.0))
    else:
        dealt = Bucketizer(splits=blocks.splits, inputCol="_arrival_us", outputCol="_stretch",
                           handleInvalid="keep").transform(with_us)
    crowded = F.col("_arrival_us").isin(blocks.crowded)
    return dealt.withColumn("_block", F.struct(
        "_stretch", F.when(crowded, F.col("kafka_partition")).otherwise(0).alias("partition"),
        F.when(crowded, F.floor(F.col("kafka_offset") / blocks.offsets)).otherwise(0).alias("offsets"))
    ).drop("_arrival_us", "_stretch")


def with_high_water(valid: DataFrame, blocks: int | None = None,
                    seed: int | None = None,
                    boundary_source: DataFrame | None = None,
                    replays: bool = False) -> DataFrame:
    """Add ``high_water_ms``: greatest event_ms of the messages that arrived earlier.

    ``seed`` is the mark left by earlier input (a previous micro-batch).
    With ``replays``, ``valid`` may hold copies of a message (see
    ``logs.valid_copies``), and one of them is kept. Copies have the same place
    in the arrival order and can't change a maximum, so the sort by arrival
    finds them and rows are shuffled once.
    """
    cuts = find_blocks(valid, blocks, boundary_source)
    blocked = with_block(valid, cuts)
    arrival = Window.partitionBy("_block").orderBy(*ARRIVAL_ORDER)
    in_block = arrival.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = (blocked.groupBy("_block").agg(F.max("event_ms").alias("_block_max"))
                      .withColumn("_before", F.max("_block_max").over(
                          Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
                      .select("_block", "_before"))
    marked = blocked.withColumn("_in_block", F.max("event_ms").over(in_block))
    if replays:
        message = F.struct(*MESSAGE_KEY)
        marked = (marked.withColumn("_copy", F.lag(message).over(arrival).eqNullSafe(message))
                  .where("NOT _copy").drop("_copy"))
    return (marked.join(earlier_blocks, "_block")
            .withColumn("high_water_ms", F.greatest(
                "_in_block", "_before", F.lit(seed).cast("bigint")))
            .drop("_block", "_in_block", "_before"))


def with_lateness(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                  size_ms: int = TUMBLE_MS, blocks: int | None = None,
                  seed: int | None = None,
                  boundary_source: DataFrame | None = None,
                  replays: bool = False) -> DataFrame:
    """Add ``window_ts``, ``high_water_ms`` and ``is_late`` to validated rows."""
    marked = with_high_water(valid, blocks, seed, boundary_source, replays).withColumn(
        "window_ts", window_last_ms("event_ms", size_ms))
    late = F.coalesce(F.col("window_ts") <= F.col("high_water_ms") - F.lit(delay_ms), F.lit(False))
    return marked.withColumn("is_late", late)


def late_records(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                 blocks: int | None = None,
                 boundary_source: DataFrame | None = None,
                 replays: bool = False) -> DataFrame:
    """Whole validated records of the late messages, with their window and mark."""
    return (with_lateness(valid, delay_ms, blocks=blocks, boundary_source=boundary_source,
                          replays=replays)
            .where("is_late").select(*LATE_COLUMNS))


def on_time(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
            blocks: int | None = None,
            boundary_source: DataFrame | None = None,
            replays: bool = False) -> DataFrame:
    return (with_lateness(valid, delay_ms, blocks=blocks, boundary_source=boundary_source,
                          replays=replays)
            .where(~F.col("is_late")))


def late_share_by_datacenter(valid: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                             blocks: int | None = None,
                             boundary_source: DataFrame | None = None,
                             replays: bool = False) -> DataFrame:
    """Messages and late messages per datacenter (null is its own group)."""
    return (with_lateness(valid, delay_ms, blocks=blocks, boundary_source=boundary_source,
                          replays=replays)
            .groupBy("datacenter")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_late").alias("late_messages"))
            .withColumn("late_share", F.col("late_messages") / F.col("messages")))


# Reference SQL (DuckDB); ``valid`` is the validated log view.
_LATENESS_CTE = """
marked AS (
  SELECT *, event_ms - (((event_ms % 15000) + 15000) % 15000) + 14999 AS window_ts,
         max(event_ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ms
  FROM valid),
flagged AS (SELECT *, coalesce(window_ts <= high_water_ms - 1000, false) AS is_late FROM marked)"""

LATE_RECORDS_SQL = f"""
WITH {VALID_CTE}, {_LATENESS_CTE}
SELECT {", ".join(LATE_COLUMNS)} FROM flagged WHERE is_late
"""

LATE_SHARE_BY_DATACENTER_SQL = f"""
WITH {VALID_CTE}, {_LATENESS_CTE}
SELECT datacenter, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late_messages,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM flagged GROUP BY datacenter
"""

ON_TIME_CTE = _LATENESS_CTE
