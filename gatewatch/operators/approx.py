"""Cheap estimates for very large inputs: distinct addresses, heavy hitters and
arrival-delay quantiles.

* Distinct counts use HyperLogLog sketches. Sliding windows build one sketch
  per 15-second pane and union the 20 pane sketches of each window, so no
  request is copied per window.
* Heavy hitters use Misra-Gries summaries: each partition keeps at most k
  counters (exact counts of a batch reduced by the k+1-th largest), and the
  summaries are summed. A summed count undercounts by at most N/(k+1), so with
  k = 399 every estimate is within 0.25% of N.
* Quantiles use Spark's approximate percentile with a fixed relative rank error.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.time import SLIDE_WINDOW_MS, TUMBLE_MS, epoch_ms, window_start_ms
from gatewatch.operators.traffic import with_window

HLL_LG_K = 14           # 16,384 buckets: about 0.8% relative standard error
PERCENTILE_ACCURACY = 10_000


def approx_distinct_ips_per_window(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact requests and estimated distinct addresses per event window."""
    return (with_window(valid).groupBy("window_ts")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.approx_count_distinct("client_ip", rsd).cast("double")
                 .alias("distinct_ips_estimate")))


def approx_credential_spread(valid: DataFrame, size_ms: int = SLIDE_WINDOW_MS,
                             slide_ms: int = TUMBLE_MS, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per sliding window and subject: exact requests, estimated distinct addresses."""
    panes = (valid.where(F.col("auth_sub").isNotNull())
             .select("auth_sub", "client_ip", window_start_ms("event_ms", slide_ms).alias("pane"))
             .groupBy("pane", "auth_sub")
             .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("client_ip", lg_k).alias("sk")))
    ends = F.sequence(F.col("pane") + F.lit(slide_ms), F.col("pane") + F.lit(size_ms),
                      F.lit(slide_ms))
    return (panes.select(F.explode(ends).alias("window_ts"), "auth_sub", "n", "sk")
            .groupBy("window_ts", "auth_sub")
            .agg(F.sum("n").cast("bigint").alias("request_count"),
                 F.hll_union_agg("sk", True).alias("sk"))
            .select("window_ts", "auth_sub", "request_count",
                    F.hll_sketch_estimate("sk").cast("double").alias("ip_count_estimate")))


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep the k largest counters minus the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def misra_gries(key: str, k: int):
    """A mapInPandas function emitting each partition's summary and row count."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[key].dropna().value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values})
        total = pd.DataFrame({"item": [None], "count": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return summarise


def approx_top_talkers(valid: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Addresses sending at least ``support`` of all messages, with approximate counts.

    Every address at or above ``support`` is reported, none below
    ``support - error``, and each count is within ``error`` of the truth
    (both as shares of all messages).
    """
    k = int(2 / error) - 1
    summaries = (valid.select("client_ip")
                 .mapInPandas(misra_gries("client_ip", k), "item string, count bigint"))
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    # N, the number of messages, as a scalar subquery over the summaries.
    total = merged.where(F.col("item").isNull()).select("count").scalar()
    # The summed counters undercount by at most N / (k + 1) = error / 2 of N.
    threshold = support - error / 2
    return (merged.where(F.col("item").isNotNull()
                         & (F.col("count") >= F.lit(threshold) * total))
            .select(F.col("item").alias("client_ip"),
                    F.col("count").cast("bigint").alias("request_count_estimate"),
                    (F.col("count") / total).alias("share_estimate")))


def arrival_delay_quantiles(valid: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Arrival delay (arrival minus event time, ms) per datacenter: exact min and
    max, approximate p50, p95 and p99."""
    delay = (epoch_ms("kafka_ts") - F.col("event_ms")).alias("delay_ms")
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return (valid.select("datacenter", delay).groupBy("datacenter")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("delay_ms").alias("min_ms"),
                 q.alias("q"), F.max("delay_ms").alias("max_ms"))
            .select("datacenter", "messages", "min_ms",
                    F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p95_ms"),
                    F.col("q")[2].cast("bigint").alias("p99_ms"), "max_ms"))
