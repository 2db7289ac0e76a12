"""Per-address alerts over 15-second event-time windows.

A failure is a status of 400 or more and a success a status of 200-399;
other statuses count only as requests. Thresholds are parameters and are
compared exactly (decimal arithmetic), so a share of exactly 20% passes a
20% limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.status import is_failure, is_success
from gatewatch.functions.time import TUMBLE_MS
from gatewatch.operators.logs import VALID_CTE
from gatewatch.operators.traffic import with_window


def _share(value: float) -> Column:
    return F.lit(str(value)).cast("decimal(20,10)")


def address_windows(valid: DataFrame, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Requests, failures and successes per (event window, address)."""
    return (with_window(valid.where(F.col("client_ip").isNotNull()), size_ms=size_ms)
            .groupBy("window_ts", "client_ip")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(is_failure()).alias("failure_count"),
                 F.count_if(is_success()).alias("success_count")))


def error_rate_alerts(valid: DataFrame, min_requests: int = 2,
                      min_failure_rate: float = 0.5) -> DataFrame:
    """Address windows with enough requests and a high share of failures."""
    return rate_alerts(address_windows(valid), min_requests, min_failure_rate)


def rate_alerts(counts: DataFrame, min_requests: int = 2,
                min_failure_rate: float = 0.5) -> DataFrame:
    return (counts.where((F.col("request_count") >= min_requests)
                         & (F.col("failure_count")
                            >= _share(min_failure_rate) * F.col("request_count")))
            .select("window_ts", "client_ip", "request_count", "failure_count",
                    (F.col("failure_count") / F.col("request_count")).alias("failure_rate")))


def with_prior(counts: DataFrame, size_ms: int = TUMBLE_MS, prior_ms: int = 60_000) -> DataFrame:
    """Add the address's totals over the ``prior_ms`` before each window's start.

    The range frame runs per address over one row per active window, so a
    busy address costs as many rows as it has windows, not requests.
    """
    if prior_ms % size_ms:
        raise ValueError("the prior period must be a whole number of windows")
    w = Window.partitionBy("client_ip").orderBy("window_ts").rangeBetween(-prior_ms, -size_ms)
    return counts.select(
        "*",
        F.coalesce(F.sum("request_count").over(w), F.lit(0)).cast("bigint").alias("prior_request_count"),
        F.coalesce(F.sum("success_count").over(w), F.lit(0)).cast("bigint").alias("prior_success_count"),
        F.coalesce(F.sum("failure_count").over(w), F.lit(0)).cast("bigint").alias("prior_failure_count"))


def spike_alerts(with_history: DataFrame, min_failures: int = 2, min_failure_share: float = 0.5,
                 min_prior_successes: int = 3, max_prior_failure_share: float = 0.2) -> DataFrame:
    cond = ((F.col("failure_count") >= min_failures)
            & (F.col("failure_count") >= _share(min_failure_share) * F.col("request_count"))
            & (F.col("prior_success_count") >= min_prior_successes)
            & (F.col("prior_failure_count")
               <= _share(max_prior_failure_share) * F.col("prior_request_count")))
    return with_history.where(cond).select(
        "window_ts", "client_ip", "request_count", "failure_count", "prior_request_count",
        "prior_success_count", "prior_failure_count")


def failure_spike_alerts(valid: DataFrame, min_failures: int = 2, min_failure_share: float = 0.5,
                         min_prior_successes: int = 3, max_prior_failure_share: float = 0.2,
                         prior_ms: int = 60_000) -> DataFrame:
    """A failing window right after a healthy prior minute of the same address."""
    return spike_alerts(with_prior(address_windows(valid), prior_ms=prior_ms), min_failures,
                        min_failure_share, min_prior_successes, max_prior_failure_share)


def distributed_failure_alerts(valid: DataFrame, min_failing_ips: int = 3, surge_factor: int = 3,
                               prior_ms: int = 300_000, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Hosts where many more addresses fail at once than in the windows before.

    A host window is listed when at least ``min_failing_ips`` addresses fail
    in it and that is at least ``surge_factor`` times the average of the
    host's own windows in the ``prior_ms`` before. Addresses are counted from
    one row per window, host and address, so a busy host is shared between
    tasks; the look back reads one row per active window of a host.
    """
    if prior_ms % size_ms:
        raise ValueError("the prior period must be a whole number of windows")
    addresses = (with_window(valid.where(F.col("request_uri_host").isNotNull()), size_ms=size_ms)
                 .groupBy("window_ts", "request_uri_host", "client_ip")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_failure()).alias("failed")))
    hosts = addresses.groupBy("window_ts", "request_uri_host").agg(
        F.sum("n").alias("request_count"), F.sum("failed").alias("failure_count"),
        F.count_if(F.col("client_ip").isNotNull() & (F.col("failed") > 0)).alias("failing_ips"))
    before = Window.partitionBy("request_uri_host").orderBy("window_ts").rangeBetween(-prior_ms, -size_ms)
    return (hosts.withColumn("prior_windows", F.count(F.lit(1)).over(before))
            .withColumn("prior_failing_ips", F.sum("failing_ips").over(before))
            .where((F.col("prior_windows") >= 1) & (F.col("failing_ips") >= min_failing_ips)
                   & (F.col("failing_ips") * F.col("prior_windows")
                      >= F.lit(surge_factor) * F.col("prior_failing_ips"))))


# Reference SQL (DuckDB); ``valid`` is the validated log view.
_ADDRESS_WINDOWS_CTE = """
aw AS (
  SELECT event_ms - (((event_ms % 15000) + 15000) % 15000) + 14999 AS window_ts, client_ip,
         count(*) AS request_count,
         count(*) FILTER (WHERE http_status >= 400) AS failure_count,
         count(*) FILTER (WHERE http_status BETWEEN 200 AND 399) AS success_count
  FROM valid WHERE client_ip IS NOT NULL GROUP BY ALL)"""

ERROR_RATE_ALERTS_SQL = f"""
WITH {VALID_CTE}, {_ADDRESS_WINDOWS_CTE}
SELECT window_ts, client_ip, CAST(request_count AS BIGINT) AS request_count,
       CAST(failure_count AS BIGINT) AS failure_count, failure_count / request_count AS failure_rate
FROM aw WHERE request_count >= 2 AND failure_count >= 0.5 * request_count
"""

FAILURE_SPIKE_ALERTS_SQL = f"""
WITH {VALID_CTE}, {_ADDRESS_WINDOWS_CTE},
h AS (
  SELECT a.*, coalesce(sum(p.request_count), 0) AS prior_request_count,
         coalesce(sum(p.success_count), 0) AS prior_success_count,
         coalesce(sum(p.failure_count), 0) AS prior_failure_count
  FROM aw a LEFT JOIN aw p ON p.client_ip = a.client_ip
   AND p.window_ts BETWEEN a.window_ts - 60000 AND a.window_ts - 15000
  GROUP BY ALL)
SELECT window_ts, client_ip, CAST(request_count AS BIGINT) AS request_count,
       CAST(failure_count AS BIGINT) AS failure_count,
       CAST(prior_request_count AS BIGINT) AS prior_request_count,
       CAST(prior_success_count AS BIGINT) AS prior_success_count,
       CAST(prior_failure_count AS BIGINT) AS prior_failure_count
FROM h
WHERE failure_count >= 2 AND failure_count >= 0.5 * request_count
  AND prior_success_count >= 3 AND prior_failure_count <= 0.2 * prior_request_count
"""

DISTRIBUTED_FAILURE_ALERTS_SQL = f"""
WITH {VALID_CTE},
hosts AS (
  SELECT event_ms - (((event_ms % 15000) + 15000) % 15000) + 14999 AS window_ts, request_uri_host,
         count(*) AS request_count, count(*) FILTER (WHERE http_status >= 400) AS failure_count,
         count(DISTINCT client_ip) FILTER (WHERE http_status >= 400) AS failing_ips
  FROM valid WHERE request_uri_host IS NOT NULL GROUP BY ALL)
SELECT h.window_ts, h.request_uri_host, h.request_count, h.failure_count, h.failing_ips,
       count(*) AS prior_windows, CAST(sum(p.failing_ips) AS BIGINT) AS prior_failing_ips
FROM hosts h JOIN hosts p ON p.request_uri_host = h.request_uri_host
 AND p.window_ts BETWEEN h.window_ts - 300000 AND h.window_ts - 15000
GROUP BY ALL
HAVING h.failing_ips >= 3 AND h.failing_ips * count(*) >= 3 * sum(p.failing_ips)
"""
