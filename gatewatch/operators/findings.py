"""What an analyst looks at first: suspicious addresses and travelling credentials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.time import window_start_ms
from gatewatch.operators.geo import GEO_CTES, add_geo
from gatewatch.operators.logs import VALID_CTE

# Time that one task looks at for one credential.
STRETCH_MS = 60_000

# Detectors of ``address_findings`` and the columns that count their windows.
DETECTORS = {"traffic": "traffic_windows", "error": "error_windows", "credential": "credential_windows",
             "spike": "spike_windows", "rate": "rate_windows"}
_SUBJECT = "subject"


def _steps(rows: DataFrame, earlier: str, later: str) -> DataFrame:
    return rows.where(F.col(earlier).isNotNull()).select(
        "auth_sub", F.col(f"{earlier}.country").alias("from_country"), F.col(f"{later}.country").alias("to_country"),
        F.col(f"{later}.event_ms").alias("at"),
        (F.col(f"{later}.event_ms") - F.col(f"{earlier}.event_ms")).alias("gap"))


def credential_country_switches(valid: DataFrame, dimension: DataFrame, max_gap_ms: int = 300_000) -> DataFrame:
    """Credentials whose neighbouring requests come from two countries within ``max_gap_ms``.

    One row per subject and pair of countries. Requests from addresses
    without a known country are passed over. Neighbours are found inside
    stretches of a minute first and then between the ends of stretches, so one
    subject with very many requests is shared between tasks.
    """
    places = (dimension.where(F.col("success") & F.col("country").isNotNull())
              .select(F.col("ip").alias("client_ip"), "country"))
    located = (valid.where(F.col("auth_sub").isNotNull())
               .select("auth_sub", "client_ip", "event_ms", "kafka_ts", "kafka_partition", "kafka_offset")
               .join(places, "client_ip")
               .select("auth_sub", window_start_ms("event_ms", STRETCH_MS).alias("stretch"),
                       F.struct("event_ms", "kafka_ts", "kafka_partition", "kafka_offset", "country").alias("here")))
    inside = Window.partitionBy("auth_sub", "stretch").orderBy("here")
    between = Window.partitionBy("auth_sub").orderBy("stretch")
    near = located.withColumn("before", F.lag("here").over(inside))
    ends = (located.groupBy("auth_sub", "stretch").agg(F.min("here").alias("here"), F.max("here").alias("last"))
            .withColumn("before", F.lag("last").over(between)))
    return (_steps(near, "before", "here").union(_steps(ends, "before", "here"))
            .where((F.col("from_country") != F.col("to_country")) & (F.col("gap") <= max_gap_ms))
            .groupBy("auth_sub", "from_country", "to_country")
            .agg(F.count(F.lit(1)).alias("switches"), F.min("gap").alias("shortest_gap_ms"),
                 F.min("at").alias("first_switch_ms"), F.max("at").alias("last_switch_ms")))


def _found(rows: DataFrame, detector: str, window_ts: Column | str = "window_ts",
           subject: Column | None = None) -> DataFrame:
    nobody = F.lit(None).cast("string")
    return rows.where(F.col("client_ip").isNotNull()).select(
        "client_ip", F.lit(detector).alias("detector"), window_ts,
        (nobody if subject is None else subject).alias("subject"))


def address_findings(traffic: DataFrame, errors: DataFrame, shared: DataFrame, spikes: DataFrame,
                     rates: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per address that any detector found, with the reasons and the period.

    ``traffic`` and ``errors`` are leaderboards without their 'other' rows,
    ``shared`` is the leaderboard of credentials used from several addresses
    (each with its ``ips``), ``spikes`` and ``rates`` are alerts per address.
    Windows are counted once per detector, however often an address is listed.
    """
    users = shared.select("window_ts", "auth_sub", F.explode("ips").alias("client_ip"))
    found = _found(users, _SUBJECT, F.lit(None).cast("bigint").alias("window_ts"), F.col("auth_sub"))
    for detector, rows in zip(DETECTORS, (traffic, errors, users, spikes, rates)):
        found = found.union(_found(rows, detector))
    counts = found.distinct().groupBy("client_ip").agg(
        *(F.count_if(F.col("detector") == d).alias(c) for d, c in DETECTORS.items()),
        F.count_if(F.col("detector") == _SUBJECT).alias("shared_subjects"),
        F.min("window_ts").alias("first_window_ts"), F.max("window_ts").alias("last_window_ts"))
    reasons = sum(((F.col(c) > 0).cast("int") for c in DETECTORS.values()), F.lit(0))
    return add_geo(counts.select("client_ip", reasons.alias("detectors"), *counts.columns[1:]), dimension)


# Reference SQL (DuckDB); ``valid`` is the validated log view.
CREDENTIAL_COUNTRY_SWITCHES_SQL = f"""
WITH {VALID_CTE}, {GEO_CTES},
steps AS (
  SELECT auth_sub, g.country AS to_country, event_ms AS at_ms,
         lag(g.country) OVER w AS from_country, event_ms - lag(event_ms) OVER w AS gap
  FROM valid v JOIN geo g ON v.client_ip = g.ip
  WHERE auth_sub IS NOT NULL AND g.success AND g.country IS NOT NULL
  WINDOW w AS (PARTITION BY auth_sub ORDER BY event_ms, v.kafka_ts, kafka_partition, kafka_offset))
SELECT auth_sub, from_country, to_country, count(*) AS switches, min(gap) AS shortest_gap_ms,
       min(at_ms) AS first_switch_ms, max(at_ms) AS last_switch_ms
FROM steps WHERE from_country <> to_country AND gap <= 300000
GROUP BY auth_sub, from_country, to_country
"""
