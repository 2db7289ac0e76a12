"""Traffic keys per tumbling window: counts, leaderboards and window totals.

A traffic key is (namespace, request_uri_host, client_ip, success). Nulls are
values of their own and text is compared exactly, so one address can hold
several leaderboard places (per host, per namespace, per status class).

Windows are 15-second tumbling windows on either the event time (request
completion) or the arrival time of the message, labelled by their last
millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.status import is_failure, status_class
from gatewatch.functions.time import TUMBLE_MS, epoch_ms, window_last_ms
from gatewatch.operators.logs import VALID_CTE
from gatewatch.session import spread

TRAFFIC_KEY = ["namespace", "request_uri_host", "client_ip", "success"]
COUNT_COLUMNS = ["window_ts", *TRAFFIC_KEY, "request_count"]
LEADERBOARD_COLUMNS = ["window_ts", "rank", *TRAFFIC_KEY, "request_count"]

EVENT_CLOCK = "event"
ARRIVAL_CLOCK = "arrival"

# Labels of the row that sums every key outside the top N.
OTHER_IP = "other"
OTHER_TEXT = "-"
OTHER_SUCCESS = "NA"


def clock_ms(clock: str) -> Column:
    """Event time (request completion) or arrival time, in epoch ms."""
    if clock == EVENT_CLOCK:
        return F.col("event_ms")
    if clock == ARRIVAL_CLOCK:
        return epoch_ms("kafka_ts")
    raise ValueError(f"unknown clock {clock!r}")


def with_window(valid: DataFrame, clock: str = EVENT_CLOCK, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Add ``window_ts``, the last millisecond of the row's tumbling window."""
    return valid.withColumn("window_ts", window_last_ms(clock_ms(clock), size_ms))


def traffic_rows(valid: DataFrame, clock: str = EVENT_CLOCK, size_ms: int = TUMBLE_MS) -> DataFrame:
    """Windowed traffic keys, one row per message."""
    return valid.select(
        window_last_ms(clock_ms(clock), size_ms).alias("window_ts"),
        "namespace", "request_uri_host", "client_ip",
        status_class("http_status").alias("success"))


def traffic_counts(valid: DataFrame, clock: str = EVENT_CLOCK, size_ms: int = TUMBLE_MS,
                   rows: int = 0) -> DataFrame:
    """Messages per traffic key and window (a partial count runs before the shuffle).

    ``rows`` is about how many messages there are; many are dealt to more tasks."""
    return (spread(traffic_rows(valid, clock, size_ms), rows, "window_ts", *TRAFFIC_KEY)
            .groupBy("window_ts", *TRAFFIC_KEY)
            .agg(F.count(F.lit(1)).alias("request_count")))


def merge_counts(*partials: DataFrame) -> DataFrame:
    """Sum partial count tables with the columns of ``traffic_counts``.

    Grouping treats null key values as equal, so partial rows with null keys
    merge like any other.
    """
    if not partials:
        raise ValueError("at least one count table is needed")
    merged = partials[0].select(*COUNT_COLUMNS)
    for part in partials[1:]:
        merged = merged.unionByName(part.select(*COUNT_COLUMNS))
    return (merged.groupBy("window_ts", *TRAFFIC_KEY)
            .agg(F.sum("request_count").cast("bigint").alias("request_count")))


def leaderboard_order() -> list[Column]:
    """Count descending, then the key ascending in byte order with nulls first."""
    return [F.desc("request_count"), *[F.asc_nulls_first(c) for c in TRAFFIC_KEY]]


def rank_with_other(table: DataFrame, top_n: int, counted: bool = True) -> DataFrame:
    """Top ``top_n`` keys per window plus one 'other' row summing the rest.

    ``table`` holds either windowed rows (``counted=False``) or counts as
    ``traffic_counts`` and ``merge_counts`` return them, one row per key. Rows
    are counted by one aggregate with two grouping sets, which yields both the
    per-key counts and the window total. Counts only lack the total, so their
    keys aren't shuffled again. The total row is
    ordered first in its window, so the rank filter keeps it alongside the
    top N keys. Spark applies that filter as a window group limit on both
    sides of the shuffle, so a window with millions of keys never reaches
    one task whole. The 'other' count is the
    total minus the kept keys, present only when some key was left out.
    """
    if counted:
        totals = table.groupBy("window_ts").agg(F.sum("request_count").cast("bigint").alias("request_count"))
        grouped = (table.select(*COUNT_COLUMNS, F.lit(0).alias("_gid"))
                   .unionByName(totals.withColumn("_gid", F.lit(1)), allowMissingColumns=True))
    else:
        grouped = (table.groupingSets([["window_ts", *TRAFFIC_KEY], ["window_ts"]],
                                      "window_ts", *TRAFFIC_KEY)
                   .agg(F.count(F.lit(1)).alias("request_count"), F.grouping_id().alias("_gid")))
    order = [F.desc("_gid"), *leaderboard_order()]
    ranked = (grouped.withColumn("_pos", F.row_number().over(
                  Window.partitionBy("window_ts").orderBy(*order)))
              .where(F.col("_pos") <= top_n + 1))
    whole = Window.partitionBy("window_ts")
    is_total = F.col("_gid") > 0
    marked = (ranked
              .withColumn("_total", F.max(F.when(is_total, F.col("request_count"))).over(whole))
              .withColumn("_kept", F.sum(F.when(~is_total, F.col("request_count"))).over(whole)))
    other = F.col("_total") - F.coalesce(F.col("_kept"), F.lit(0))
    return marked.where(~is_total | (other > 0)).select(
        "window_ts",
        F.when(is_total, F.lit(top_n + 1)).otherwise(F.col("_pos") - 1).cast("int").alias("rank"),
        F.when(is_total, F.lit(OTHER_TEXT)).otherwise(F.col("namespace")).alias("namespace"),
        F.when(is_total, F.lit(OTHER_TEXT)).otherwise(F.col("request_uri_host"))
        .alias("request_uri_host"),
        F.when(is_total, F.lit(OTHER_IP)).otherwise(F.col("client_ip")).alias("client_ip"),
        F.when(is_total, F.lit(OTHER_SUCCESS)).otherwise(F.col("success")).alias("success"),
        F.when(is_total, other).otherwise(F.col("request_count")).cast("bigint")
        .alias("request_count"))


def top_traffic(valid: DataFrame, top_n: int = 10, clock: str = EVENT_CLOCK) -> DataFrame:
    """Busiest traffic keys per 15-second window: top N plus 'other' at rank N + 1."""
    return rank_with_other(traffic_rows(valid, clock), top_n, counted=False)


def top_errors(valid: DataFrame, top_n: int = 15) -> DataFrame:
    """Keys causing the most error responses (status >= 400) per arrival window."""
    return rank_with_other(traffic_rows(valid.where(is_failure()), ARRIVAL_CLOCK), top_n,
                           counted=False)


def is_other_row(rank: str = "rank", top_n: int = 10) -> Column:
    return F.col(rank) == F.lit(top_n + 1)


def window_totals(valid: DataFrame) -> DataFrame:
    """Per event-time window: distinct traffic keys, requests and distinct addresses.

    One aggregate with two grouping sets, (window, key) and (window,
    address), counts both kinds of group in a single pass; a second,
    much smaller aggregate per window counts the groups. Both distinct
    counts are exact.
    """
    grouped = (traffic_rows(valid)
               .groupingSets([["window_ts", *TRAFFIC_KEY], ["window_ts", "client_ip"]],
                             "window_ts", *TRAFFIC_KEY)
               .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid")))
    per_key = F.col("_gid") == 0
    return grouped.groupBy("window_ts").agg(
        F.count_if(per_key).alias("key_count"),
        F.sum(F.when(per_key, F.col("n"))).cast("bigint").alias("request_count"),
        F.count_if(~per_key & F.col("client_ip").isNotNull()).alias("distinct_ips"))


def count_totals(counts: DataFrame) -> DataFrame:
    """``window_totals`` of the messages that ``traffic_counts`` has counted."""
    return counts.groupBy("window_ts").agg(
        F.count(F.lit(1)).alias("key_count"), F.sum("request_count").cast("bigint").alias("request_count"),
        F.countDistinct("client_ip").alias("distinct_ips"))


def namespace_error_rates(valid: DataFrame) -> DataFrame:
    """Requests, errors and error share per namespace and event-time window."""
    return (with_window(valid)
            .groupBy("window_ts", "namespace")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(is_failure()).alias("error_count"))
            .withColumn("error_rate", F.col("error_count") / F.col("request_count")))


# Reference SQL (DuckDB); ``valid`` is the validated log view.
_WINDOW_EVENT = "(event_ms - ((event_ms % 15000) + 15000) % 15000 + 14999)"
_WINDOW_ARRIVAL = ("(epoch_us(kafka_ts) // 1000 - (((epoch_us(kafka_ts) // 1000) % 15000) + 15000) % 15000"
                   " + 14999)")
_SUCCESS = "CASE WHEN http_status BETWEEN 200 AND 399 THEN 'OK' ELSE 'Error' END"


def counts_sql(window_expr: str, where: str = "TRUE", source: str = "valid") -> str:
    return f"""
SELECT {window_expr} AS window_ts, namespace, request_uri_host, client_ip, {_SUCCESS} AS success,
       CAST(count(*) AS BIGINT) AS request_count
FROM {source} WHERE {where} GROUP BY ALL"""


def board_ctes(counts: str, top_n: int) -> str:
    """CTEs ending in ``board``, the leaderboard built from the ``counts`` SQL."""
    return f"""
counts AS ({counts}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_ts ORDER BY request_count DESC,
      namespace ASC NULLS FIRST, request_uri_host ASC NULLS FIRST, client_ip ASC NULLS FIRST,
      success ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts),
board AS (
  SELECT window_ts, rank, namespace, request_uri_host, client_ip, success, request_count
  FROM ranked WHERE rank <= {top_n}
  UNION ALL
  SELECT window_ts, {top_n + 1} AS rank, '-', '-', 'other', 'NA', CAST(sum(request_count) AS BIGINT)
  FROM ranked WHERE rank > {top_n} GROUP BY window_ts)"""


WINDOW_EVENT_SQL = _WINDOW_EVENT
WINDOW_ARRIVAL_SQL = _WINDOW_ARRIVAL


def _top_sql(counts: str, top_n: int) -> str:
    return f"""
WITH {VALID_CTE},
counts AS ({counts}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_ts ORDER BY request_count DESC,
      namespace ASC NULLS FIRST, request_uri_host ASC NULLS FIRST, client_ip ASC NULLS FIRST,
      success ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts)
SELECT window_ts, rank, namespace, request_uri_host, client_ip, success, request_count
FROM ranked WHERE rank <= {top_n}
UNION ALL
SELECT window_ts, {top_n + 1} AS rank, '-', '-', 'other', 'NA', CAST(sum(request_count) AS BIGINT)
FROM ranked WHERE rank > {top_n} GROUP BY window_ts
"""


TRAFFIC_COUNTS_SQL = f"WITH {VALID_CTE}\n{counts_sql(_WINDOW_EVENT)}"
ARRIVAL_TRAFFIC_COUNTS_SQL = f"WITH {VALID_CTE}\n{counts_sql(_WINDOW_ARRIVAL)}"
TOP_TRAFFIC_SQL = _top_sql(counts_sql(_WINDOW_EVENT), 10)
TOP_ERRORS_SQL = _top_sql(counts_sql(_WINDOW_ARRIVAL, "http_status >= 400"), 15)

WINDOW_TOTALS_SQL = f"""
WITH {VALID_CTE}
SELECT {_WINDOW_EVENT} AS window_ts,
       CAST(count(DISTINCT struct_pack(a := namespace, b := request_uri_host, c := client_ip,
                                       d := {_SUCCESS})) AS BIGINT) AS key_count,
       CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS distinct_ips
FROM valid GROUP BY 1
"""

NAMESPACE_ERROR_RATES_SQL = f"""
WITH {VALID_CTE}
SELECT {_WINDOW_EVENT} AS window_ts, namespace, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE http_status >= 400) AS BIGINT) AS error_count,
       count(*) FILTER (WHERE http_status >= 400) / count(*) AS error_rate
FROM valid GROUP BY ALL
"""

