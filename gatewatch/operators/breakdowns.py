"""Traffic broken down by geolocated country and by rule-assigned segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.status import is_failure
from gatewatch.operators.geo import GEO_CTES, add_geo, geo_columns_sql
from gatewatch.operators.logs import VALID_CTE
from gatewatch.operators.segments import SEGMENT_MATCHES_CTE, RuleSet, apply_segments
from gatewatch.operators.traffic import (ARRIVAL_CLOCK, WINDOW_ARRIVAL_SQL, WINDOW_EVENT_SQL,
                                        with_window)


def traffic_by_country(valid: DataFrame, dimension: DataFrame) -> DataFrame:
    """Requests, errors and distinct addresses per country and event window.

    Requests are first summed per (window, address), so the geo join sees one
    row per active address and window instead of one per request. Each
    address maps to one country, so counting the pre-aggregated non-null
    addresses of a group counts its distinct addresses.
    """
    per_ip = (with_window(valid).groupBy("window_ts", "client_ip")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_failure()).alias("e")))
    located = add_geo(per_ip, dimension)
    return (located.groupBy("window_ts", "geo_country")
            .agg(F.sum("n").cast("bigint").alias("request_count"),
                 F.sum("e").cast("bigint").alias("error_count"),
                 F.count("client_ip").alias("distinct_ips")))


def traffic_by_phase(valid: DataFrame, rules: RuleSet) -> DataFrame:
    """Requests and errors per segment phase, segment address group and arrival window."""
    rows = apply_segments(with_window(valid, ARRIVAL_CLOCK)
                          .select("window_ts", "client_ip", "request_uri_host", "http_status"),
                          rules)
    return (rows.groupBy("window_ts", "segment_phase", "segment_ip")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(is_failure()).alias("error_count")))


# Reference SQL (DuckDB) over views named after the stored tables.
TRAFFIC_BY_COUNTRY_SQL = f"""
WITH {VALID_CTE}, {GEO_CTES},
r AS (SELECT {WINDOW_EVENT_SQL} AS window_ts, client_ip, http_status FROM valid),
located AS (SELECT r.window_ts, r.client_ip, r.http_status, {geo_columns_sql()}
            FROM r LEFT JOIN geo g ON r.client_ip = g.ip)
SELECT window_ts, geo_country, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE http_status >= 400) AS BIGINT) AS error_count,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS distinct_ips
FROM located GROUP BY window_ts, geo_country
"""

TRAFFIC_BY_PHASE_SQL = f"""
WITH {VALID_CTE},
pairs AS (SELECT DISTINCT client_ip, request_uri_host FROM valid),
{SEGMENT_MATCHES_CTE}
SELECT {WINDOW_ARRIVAL_SQL} AS window_ts, l.segment_phase, l.segment_ip,
       CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (WHERE v.http_status >= 400) AS BIGINT) AS error_count
FROM valid v JOIN labelled l ON v.client_ip IS NOT DISTINCT FROM l.client_ip
 AND v.request_uri_host IS NOT DISTINCT FROM l.request_uri_host
GROUP BY ALL
"""
