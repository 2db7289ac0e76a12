"""Folding late messages back into published event-time leaderboards.

A leaderboard is published when its window closes, without the messages that
come later. This job counts those too and replaces the windows that they
change; all other windows keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.functions.status import status_class
from gatewatch.operators import geo, lateness, traffic
from gatewatch.operators.logs import VALID_CTE
from gatewatch.operators.ranking import with_rank
from gatewatch.session import stored

BOARD_DDL = ("rank int, namespace string, request_uri_host string, client_ip string, success string, "
             "request_count bigint, geo_success boolean, geo_country string, geo_region string, geo_city string, "
             "geo_org string, geo_isp string, window_ts bigint")


def publish_windows(board: DataFrame, path: str) -> None:
    """Write leaderboard rows, replacing the windows they belong to and no others."""
    (board.repartition("window_ts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_ts").parquet(path))


def published_board(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BOARD_DDL).parquet(path)


def correct_leaderboard(marked: DataFrame, dimension: DataFrame, path: str, top_n: int = 10) -> DataFrame:
    """Correct the leaderboard table at ``path`` and list the keys that were counted too low.

    ``marked`` holds all messages with ``window_ts`` and ``is_late`` (see
    ``lateness.with_lateness``). Returns a row per traffic key and window with
    a late message: its counts and its ranks among all keys of the window,
    before (null if it wasn't counted at all) and after. Running it again
    writes the same windows again and returns the same rows.
    """
    key = ["window_ts", *traffic.TRAFFIC_KEY]
    counts = stored(marked.where("window_ts IS NOT NULL").withColumn("success", status_class("http_status"))
                    .groupBy(*key).agg(F.count_if(~F.col("is_late")).alias("published_count"),
                                       F.count_if("is_late").alias("late_count"),
                                       F.count("*").alias("request_count")), "counts")
    affected = counts.where("late_count > 0").select("window_ts").distinct()
    counts = counts.join(affected, "window_ts", "left_semi")
    board = traffic.rank_with_other(counts.select(*key, "request_count"), top_n)
    publish_windows(geo.add_geo(board, dimension, no_address=traffic.is_other_row(top_n=top_n)), path)
    before = [F.desc("published_count"), *traffic.leaderboard_order()[1:]]
    ranked = with_rank(counts, "window_ts", traffic.leaderboard_order(), "corrected_rank")
    ranked = with_rank(ranked, "window_ts", before, "published_rank")  # keys that weren't counted come last
    return ranked.where("late_count > 0").select(
        *key, "published_count", "late_count", F.col("request_count").alias("corrected_count"),
        F.when(F.col("published_count") > 0, F.col("published_rank")).alias("published_rank"), "corrected_rank")


# Reference SQL (DuckDB) over a view named access_logs.
_KEY = "namespace NULLS FIRST, request_uri_host NULLS FIRST, client_ip NULLS FIRST, success NULLS FIRST"
LATE_CORRECTIONS_SQL = f"""
WITH {VALID_CTE}, {lateness.ON_TIME_CTE},
late AS ({traffic.counts_sql("window_ts", "is_late", "flagged")}),
timely AS (
  SELECT *, row_number() OVER (PARTITION BY window_ts ORDER BY request_count DESC, {_KEY}) AS rank
  FROM ({traffic.counts_sql("window_ts", "NOT is_late", "flagged")})),
every AS (
  SELECT *, row_number() OVER (PARTITION BY window_ts ORDER BY request_count DESC, {_KEY}) AS rank
  FROM ({traffic.counts_sql("window_ts", "TRUE", "flagged")})),
matched AS (SELECT l.*, t.request_count AS timely_count, t.rank AS timely_rank FROM late l LEFT JOIN timely t
  ON l.window_ts = t.window_ts AND l.namespace IS NOT DISTINCT FROM t.namespace
  AND l.request_uri_host IS NOT DISTINCT FROM t.request_uri_host
  AND l.client_ip IS NOT DISTINCT FROM t.client_ip AND l.success IS NOT DISTINCT FROM t.success)
SELECT m.window_ts, m.namespace, m.request_uri_host, m.client_ip, m.success,
       coalesce(m.timely_count, 0) AS published_count, m.request_count AS late_count,
       e.request_count AS corrected_count, m.timely_rank AS published_rank, e.rank AS corrected_rank
FROM matched m JOIN every e
  ON m.window_ts = e.window_ts AND m.namespace IS NOT DISTINCT FROM e.namespace
  AND m.request_uri_host IS NOT DISTINCT FROM e.request_uri_host
  AND m.client_ip IS NOT DISTINCT FROM e.client_ip AND m.success IS NOT DISTINCT FROM e.success
"""
