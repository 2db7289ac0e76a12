"""Successful requests after a series of refused ones, and blocks for attacking addresses.

A refusal has status 401 or 403. Requests of one address are ordered by event
time, then by arrival; other statuses neither count nor interrupt a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.status import is_success
from gatewatch.operators.alerts import FAILURE_SPIKE_ALERTS_SQL
from gatewatch.operators.credentials import arrival_key
from gatewatch.operators.logs import VALID_CTE
from gatewatch.operators.segments import SEGMENT_LABELS_SQL
from gatewatch.session import spread

REFUSED = [401, 403]
PERIOD_MS = 300_000
BLOCK_MS = 300_000
ALERT_COLUMNS = ["kafka_partition", "kafka_offset", "client_ip", "auth_sub", "request_uri_host", "event_ms",
                 "refusals", "first_refusal_ms"]


def break_in_alerts(valid: DataFrame, period_ms: int = PERIOD_MS, min_refusals: int = 3,
                    rows: int = 0) -> DataFrame:
    """Successes that follow ``min_refusals`` or more refusals of the same address.

    Refusals count if they come after the address's previous success and at
    most ``period_ms`` before this one. A refusal counts for one success only.

    Requests are first ordered within each millisecond of an address. What a
    later success needs to know of a millisecond is one row, so an address that
    sends a third of all requests still gives small groups. ``rows`` is about how
    many requests there are; many are dealt to more tasks.
    """
    success = is_success()
    moment = Window.partitionBy("client_ip", "event_ms").orderBy(arrival_key())
    earlier = moment.rowsBetween(Window.unboundedPreceding, -1)
    answered = (valid.where(F.col("client_ip").isNotNull() & F.col("event_ms").isNotNull()
                            & (success | F.col("http_status").isin(REFUSED)))
                .select("kafka_partition", "kafka_offset", "kafka_ts", "client_ip", "auth_sub", "request_uri_host",
                        "event_ms", success.alias("ok")))
    ordered = (spread(answered, rows, "client_ip", "event_ms")
               .withColumn("refused", F.count_if(~F.col("ok")).over(moment.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("spent", F.max(F.when(F.col("ok"), F.col("refused"))).over(earlier)))
    moments = ordered.groupBy("client_ip", "event_ms").agg(
        F.bool_or("ok").alias("ok"),
        (F.max("refused") - F.coalesce(F.max(F.when(F.col("ok"), F.col("refused"))), F.lit(0))).alias("left"))
    # Only the first success of a millisecond can follow refusals from before it.
    before = F.when(F.col("spent").isNull(), F.col("carried"))
    own = F.col("refused") - F.coalesce("spent", F.lit(0))
    first = F.coalesce(F.when(before > 0, F.col("since")), F.col("event_ms"))
    return (ordered.where("ok").join(_carried(moments, period_ms, rows), ["client_ip", "event_ms"], "left")
            .withColumn("refusals", own + F.coalesce(before, F.lit(0)))
            .withColumn("first_refusal_ms", first)
            .where(F.col("refusals") >= min_refusals).select(*ALERT_COLUMNS))


def _carried(moments: DataFrame, period_ms: int, rows: int) -> DataFrame:
    """Refusals that a success in each millisecond inherits from earlier ones
    (``carried``), and the time of the first of them (``since``).

    ``moments`` has a row per address and millisecond: whether a request
    succeeded (``ok``) and how many refusals came after the last success
    (``left``). Addresses are cut into stretches of ``period_ms``; each is
    computed together with the one before it, which is as far as a success
    looks back.
    """
    stretch = F.floor(F.col("event_ms") / F.lit(period_ms))
    dealt = spread(moments.where("ok OR left > 0").select(
        "*", stretch.alias("home"), F.explode(F.array(stretch, stretch + 1)).alias("stretch")), 2 * rows, "client_ip", "stretch")
    whole = Window.partitionBy("client_ip", "stretch")
    before = whole.orderBy("event_ms").rowsBetween(Window.unboundedPreceding, -1)
    expired = whole.orderBy("event_ms").rangeBetween(Window.unboundedPreceding, -period_ms - 1)
    after = whole.orderBy(F.desc("event_ms")).rowsBetween(Window.unboundedPreceding, -1)
    refusal = F.when(F.col("left") > 0, F.col("event_ms"))
    summed = (dealt.withColumn("next", F.min(refusal).over(after))  # the next refusal, from here on
              .withColumn("total", F.coalesce(F.sum("left").over(before), F.lit(0))))
    # A success ends what came before it, and so does the start of the period.
    ended = F.greatest(F.max(F.when(F.col("ok"), F.col("total"))).over(before), F.sum("left").over(expired), F.lit(0))
    since = F.greatest(F.max(F.when(F.col("ok"), F.coalesce(refusal, F.col("next")))).over(before),
                       F.max(F.when(F.col("left") > 0, F.col("next"))).over(expired), F.min(refusal).over(before))
    return (summed.withColumn("carried", F.col("total") - ended).withColumn("since", since)
            .where("ok AND home = stretch AND carried > 0").select("client_ip", "event_ms", "carried", "since"))


def block_list(spikes: DataFrame, break_ins: DataFrame, labels: DataFrame, block_ms: int = BLOCK_MS) -> DataFrame:
    """Timed blocks of the addresses in ``failure_spike_alerts`` and ``break_in_alerts``.

    Each finding blocks its address for ``block_ms``; blocks that overlap or
    touch are joined. An address with a segment in ``labels`` (see
    ``segments.segment_labels``) is known and never blocked.
    """
    findings = (spikes.select("client_ip", F.col("window_ts").alias("at"), F.lit(1).alias("spike"))
                .unionByName(break_ins.select("client_ip", F.col("event_ms").alias("at"), F.lit(0).alias("spike")))
                .groupBy("client_ip", "at").agg(F.sum("spike").alias("spikes"), F.count("*").alias("n")))
    known = labels.where("segment_ip IS NOT NULL").select("client_ip").distinct()
    by_time = Window.partitionBy("client_ip").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(by_time) > block_ms, F.lit(True))
    return (findings.join(known, "client_ip", "left_anti")
            .withColumn("starts", starts.cast("int")).withColumn("block", F.sum("starts").over(by_time))
            .groupBy("client_ip", "block")
            .agg(F.min("at").alias("blocked_from_ms"), (F.max("at") + F.lit(block_ms)).alias("blocked_until_ms"),
                 F.sum("spikes").alias("spike_findings"), F.sum(F.col("n") - F.col("spikes")).alias("break_in_findings"))
            .drop("block"))


# Reference SQL (DuckDB) over views named access_logs and segment_rules.
BREAK_IN_ALERTS_SQL = f"""
WITH {VALID_CTE},
r AS (
  SELECT *, http_status BETWEEN 200 AND 399 AS ok,
         row_number() OVER (PARTITION BY client_ip
                            ORDER BY event_ms, kafka_ts, kafka_partition, kafka_offset) AS pos
  FROM valid WHERE client_ip IS NOT NULL AND (http_status BETWEEN 200 AND 399 OR http_status IN (401, 403))),
s AS (SELECT *, coalesce(lag(pos) OVER (PARTITION BY client_ip ORDER BY pos), 0) AS previous FROM r WHERE ok)
SELECT s.kafka_partition, s.kafka_offset, s.client_ip, any_value(s.auth_sub) AS auth_sub,
       any_value(s.request_uri_host) AS request_uri_host, any_value(s.event_ms) AS event_ms,
       count(*) AS refusals, min(f.event_ms) AS first_refusal_ms
FROM s JOIN r f ON f.client_ip = s.client_ip AND NOT f.ok AND f.pos > s.previous AND f.pos < s.pos
 AND f.event_ms >= s.event_ms - 300000
GROUP BY s.kafka_partition, s.kafka_offset, s.client_ip HAVING count(*) >= 3
"""

GATEWAY_BLOCK_LIST_SQL = f"""
WITH found AS (
  SELECT client_ip, window_ts AS t, 1 AS spike FROM ({FAILURE_SPIKE_ALERTS_SQL})
  UNION ALL SELECT client_ip, event_ms, 0 FROM ({BREAK_IN_ALERTS_SQL})),
strangers AS (
  SELECT * FROM found WHERE client_ip NOT IN (
    SELECT client_ip FROM ({SEGMENT_LABELS_SQL}) WHERE segment_ip IS NOT NULL AND client_ip IS NOT NULL)),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY client_ip ORDER BY t) <= 300000 THEN 0 ELSE 1 END AS starts
  FROM strangers),
blocks AS (SELECT *, sum(starts) OVER (PARTITION BY client_ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS b FROM marked)
SELECT client_ip, min(t) AS blocked_from_ms, max(t) + 300000 AS blocked_until_ms,
       CAST(sum(spike) AS BIGINT) AS spike_findings, CAST(sum(1 - spike) AS BIGINT) AS break_in_findings
FROM blocks GROUP BY client_ip, b
"""
