"""Whole-input investigation views: per-address profiles, per-credential
history and groups of credentials linked through shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.status import is_failure, is_success
from gatewatch.functions.time import SLIDE_WINDOW_MS, TUMBLE_MS, window_start_ms
from gatewatch.operators.components import connected_components
from gatewatch.operators.credentials import (CREDENTIAL, KEPT_CTE, USAGE_CTE, credential_rows, rank_shared,
                                             window_counts)
from gatewatch.operators.logs import VALID_CTE
from gatewatch.session import stored


def ip_activity_profiles(valid: DataFrame) -> DataFrame:
    """Per address: requests, failures, 429s, distinct hosts and subjects, active period."""
    return (valid.where(F.col("client_ip").isNotNull())
            .groupBy("client_ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_failure()).alias("failures"),
                 F.count_if(F.col("http_status") == 429).alias("rate_limited"),
                 F.countDistinct("request_uri_host").alias("distinct_hosts"),
                 F.countDistinct("auth_sub").alias("distinct_subjects"),
                 F.min("event_ms").alias("first_event_ms"),
                 F.max("event_ms").alias("last_event_ms")))


def credential_ip_history(valid: DataFrame) -> DataFrame:
    """Per subject: requests, every address, active period and widest 5-minute spread.

    Everything comes from stored counts per pane, subject and address, so the
    logs are read once and no address set is built for a window.
    """
    seen = stored(credential_rows(valid).where("event_ms IS NOT NULL")
                  .groupBy(window_start_ms("event_ms").alias("pane"), *CREDENTIAL, "client_ip")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("first"),
                       F.max("event_ms").alias("last")), "credential_history")
    totals = seen.groupBy("auth_sub").agg(
        F.sum("n").alias("requests"), F.array_sort(F.collect_set("client_ip")).alias("ips"),
        F.min("first").alias("first_event_ms"), F.max("last").alias("last_event_ms"))
    widest = window_counts(seen).groupBy("auth_sub").agg(F.max("ip_count").cast("int").alias("max_window_ips"))
    return totals.join(widest, "auth_sub").select(
        "auth_sub", "requests", "ips", F.size("ips").alias("ip_count"), "first_event_ms",
        "last_event_ms", "max_window_ips")


def leaked_credential_exposure(valid: DataFrame, top_n: int = 50, size_ms: int = SLIDE_WINDOW_MS,
                               slide_ms: int = TUMBLE_MS) -> DataFrame:
    """What each shared credential reached while it was on the leaderboard.

    One row per subject, namespace and host with the requests made in any
    5-minute window in which the subject was among the ``top_n`` shared
    credentials: how many, how many succeeded, from how many addresses, and
    the first and last success. Places that were only tried are listed too.

    Requests are counted per pane, subject, place and address first, so a busy
    credential is spread over its panes before it meets the leaderboard.
    """
    success = is_success()
    place = ["auth_sub", "namespace", "request_uri_host"]
    seen = stored(credential_rows(valid).where("event_ms IS NOT NULL")
                  .groupBy(window_start_ms("event_ms", slide_ms).alias("pane"), *place, "auth_type", "client_ip")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(success).alias("ok"),
                       F.min(F.when(success, F.col("event_ms"))).alias("first"),
                       F.max(F.when(success, F.col("event_ms"))).alias("last")), "credential_places")
    per_address = seen.groupBy("pane", *CREDENTIAL, "client_ip").agg(F.sum("n").alias("n"))
    panes = F.sequence(F.col("window_ts") - F.lit(size_ms), F.col("window_ts") - F.lit(slide_ms), F.lit(slide_ms))
    flagged = (rank_shared(per_address, top_n, size_ms, slide_ms)
               .select("auth_sub", F.explode(panes).alias("pane")).distinct())
    known = F.col("client_ip").isNotNull()
    return (seen.join(flagged, ["auth_sub", "pane"])
            .groupBy(*place, "client_ip")
            .agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"), F.min("first").alias("first"),
                 F.max("last").alias("last"))
            .groupBy(*place)
            .agg(F.sum("n").alias("requests"), F.sum("ok").alias("successes"),
                 F.count("client_ip").alias("ip_count"), F.count_if(known & (F.col("ok") > 0)).alias("success_ip_count"),
                 F.min("first").alias("first_success_ms"), F.max("last").alias("last_success_ms")))


def linked_credential_groups(valid: DataFrame) -> DataFrame:
    """Per subject: its group (smallest subject linked to it through shared
    addresses) and the numbers of subjects and addresses in that group.

    Each address links its subjects to the smallest one among them, which
    joins them all without listing their pairs. The distinct (subject,
    address) pairs are stored once, so the logs are read a single time.
    """
    edges = stored(valid.where(F.col("auth_sub").isNotNull() & F.col("client_ip").isNotNull())
                   .select("auth_sub", "client_ip").distinct(), "credential_edges")
    hubs = stored(edges.groupBy("client_ip").agg(F.min("auth_sub").alias("hub")), "credential_hubs")
    groups = connected_components(edges.join(hubs, "client_ip"), "auth_sub", "hub")
    labelled = stored(edges.join(groups, F.col("auth_sub") == F.col("node"), "left").select(
        "auth_sub", "client_ip", F.coalesce("component", "auth_sub").alias("group_id")), "credential_groups")
    sizes = labelled.groupBy("group_id").agg(F.count_distinct("auth_sub").alias("group_subjects"),
                                             F.count_distinct("client_ip").alias("group_ips"))
    return labelled.select("auth_sub", "group_id").distinct().join(sizes, "group_id").select(
        "auth_sub", "group_id", "group_subjects", "group_ips")


# Reference SQL (DuckDB); ``valid`` is the validated log view.
IP_ACTIVITY_PROFILES_SQL = f"""
WITH {VALID_CTE}
SELECT client_ip, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE http_status >= 400) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS rate_limited,
       CAST(count(DISTINCT request_uri_host) AS BIGINT) AS distinct_hosts,
       CAST(count(DISTINCT auth_sub) AS BIGINT) AS distinct_subjects,
       min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
FROM valid WHERE client_ip IS NOT NULL GROUP BY client_ip
"""

CREDENTIAL_IP_HISTORY_SQL = f"""
WITH {VALID_CTE}, {USAGE_CTE},
totals AS (
  SELECT auth_sub, CAST(count(*) AS BIGINT) AS requests,
         coalesce(list_sort(list_distinct(list(client_ip))), []) AS ips,
         min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms
  FROM valid WHERE auth_sub IS NOT NULL GROUP BY auth_sub)
SELECT t.auth_sub, t.requests, t.ips, CAST(len(t.ips) AS INTEGER) AS ip_count, t.first_event_ms,
       t.last_event_ms, CAST(w.m AS INTEGER) AS max_window_ips
FROM totals t JOIN (SELECT auth_sub, max(ip_count) AS m FROM usage_flat GROUP BY auth_sub) w
  ON t.auth_sub = w.auth_sub
"""

# Reachability over subjects that share an address, closed recursively. It
# is quadratic in a group's size, so it suits checks on small tables only.
LINKED_CREDENTIAL_GROUPS_SQL = f"""
WITH RECURSIVE {VALID_CTE},
edges AS (SELECT DISTINCT auth_sub, client_ip FROM valid
          WHERE auth_sub IS NOT NULL AND client_ip IS NOT NULL),
links AS (SELECT DISTINCT a.auth_sub AS s1, b.auth_sub AS s2
          FROM edges a JOIN edges b ON a.client_ip = b.client_ip),
reach(s, r) AS (
  SELECT DISTINCT auth_sub, auth_sub FROM edges
  UNION
  SELECT reach.s, links.s2 FROM reach JOIN links ON reach.r = links.s1),
groups AS (SELECT s AS auth_sub, min(r) AS group_id, count(DISTINCT r) AS group_subjects
           FROM reach GROUP BY s)
SELECT g.auth_sub, g.group_id, CAST(g.group_subjects AS BIGINT) AS group_subjects,
       CAST(count(DISTINCT e.client_ip) AS BIGINT) AS group_ips
FROM groups g JOIN reach r ON r.s = g.auth_sub JOIN edges e ON e.auth_sub = r.r
GROUP BY g.auth_sub, g.group_id, g.group_subjects
"""

LEAKED_CREDENTIAL_EXPOSURE_SQL = f"""
WITH {VALID_CTE}, {USAGE_CTE}, {KEPT_CTE},
reached AS (
  SELECT *, http_status BETWEEN 200 AND 399 AS ok FROM valid v
  WHERE EXISTS (SELECT 1 FROM kept k WHERE k.auth_sub = v.auth_sub
                AND v.event_ms >= k.window_ts - 300000 AND v.event_ms < k.window_ts))
SELECT auth_sub, namespace, request_uri_host, count(*) AS requests, count(*) FILTER (WHERE ok) AS successes,
       count(DISTINCT client_ip) AS ip_count, count(DISTINCT client_ip) FILTER (WHERE ok) AS success_ip_count,
       min(event_ms) FILTER (WHERE ok) AS first_success_ms, max(event_ms) FILTER (WHERE ok) AS last_success_ms
FROM reached GROUP BY auth_sub, namespace, request_uri_host
"""
