"""Geolocation: the changelog of answers, the per-address dimension and the
enrichment of result rows.

The changelog is keyed by the address inside the answer, never by the
message key. The dimension keeps, per address, the answer with the greatest
changelog offset, so re-sent or out-of-order copies change nothing. Answers
that the backfill appended say so, and any published answer wins over them,
whatever their offsets.
Enrichment is an exact text match on the address; rows without an answer
get placeholders instead of nulls so a dashboard can tell "no address",
"unknown address" and "failed lookup" apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.functions.json import is_malformed, parsed_once
from gatewatch.operators.logs import VALID_CTE

CONNECTION = T.StructType([
    T.StructField("org", T.StringType()),
    T.StructField("isp", T.StringType()),
    T.StructField("domain", T.StringType()),
])
ANSWER = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("message", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("connection", CONNECTION),
    T.StructField("answered_by", T.StringType()),
])

ANSWER_COLUMNS = ["ip", "success", "message", "country", "region", "city", "org", "isp", "domain"]
DIMENSION_COLUMNS = [*ANSWER_COLUMNS, "feed_offset"]
# Where an answer comes from: published by the geolocation service, or looked up by the backfill.
FEED, BACKFILL = "feed", "backfill"
GEO_COLUMNS = ["geo_success", "geo_country", "geo_region", "geo_city", "geo_org", "geo_isp"]

# Placeholders written instead of an answer.
MISSING_IP = "MissingIP"   # no address (or the 'other' row of a leaderboard)
UNKNOWN = "-"              # no answer for the address; also region, org and isp of any placeholder
FAILED = "Err"             # the provider could not resolve the address

REASON_MALFORMED = "malformed"
REASON_MISSING_IP = "missing_ip"


def _parsed(geo_feed: DataFrame) -> DataFrame:
    return parsed_once(geo_feed, "value", ANSWER, "_answer")


def _usable() -> Column:
    return ~is_malformed(F.col("value"), F.col("_answer")) & F.col("_answer.ip").isNotNull()


def parse_geo_answers(geo_feed: DataFrame) -> DataFrame:
    """Every changelog message that is a JSON object with an ip, as a typed row."""
    return changelog_answers(geo_feed).drop("source")


def changelog_answers(changelog: DataFrame) -> DataFrame:
    """``parse_geo_answers`` with the ``source`` of each answer: 'feed' or 'backfill'."""
    return _parsed(changelog).where(_usable()).select(
        "feed_offset", "kafka_ts", "msg_key",
        *[F.col(f"_answer.{c}").alias(c) for c in ["ip", "success", "message", "country",
                                                 "region", "city"]],
        *[F.col(f"_answer.connection.{c}").alias(c) for c in ["org", "isp", "domain"]],
        F.when(F.col("_answer.answered_by") == BACKFILL, BACKFILL).otherwise(FEED).alias("source"))


def rejected_geo_answers(geo_feed: DataFrame) -> DataFrame:
    """Changelog messages that cannot be used: 'malformed' or 'missing_ip'."""
    parsed = _parsed(geo_feed)
    reason = (F.when(is_malformed(F.col("value"), F.col("_answer")), F.lit(REASON_MALFORMED))
              .otherwise(F.lit(REASON_MISSING_IP)))
    return parsed.where(~_usable()).select("feed_offset", reason.alias("reason"), "value")


def latest_answers(answers: DataFrame) -> DataFrame:
    """The answer with the greatest feed_offset per address (partial max before the shuffle).

    With a ``source`` column, backfilled answers only count where nothing was published.
    """
    kept = [*DIMENSION_COLUMNS[1:], *(["source"] if "source" in answers.columns else [])]
    published = [F.coalesce(F.col("source") != BACKFILL, F.lit(True))] if "source" in kept else []
    latest = (answers.groupBy("ip")
              .agg(F.max_by(F.struct(*kept), F.struct(*published, F.col("feed_offset"))).alias("a")))
    return latest.select("ip", *[F.col(f"a.{c}").alias(c) for c in kept])


def geo_latest(geo_feed: DataFrame) -> DataFrame:
    """Compact the changelog into the current answer per address."""
    return latest_answers(parse_geo_answers(geo_feed))


def placeholder(country: str) -> list[Column]:
    return [F.lit(False), F.lit(country), F.lit(UNKNOWN), F.lit(None).cast("string"),
            F.lit(UNKNOWN), F.lit(UNKNOWN)]


def add_geo(rows: DataFrame, dimension: DataFrame, ip_col: str = "client_ip",
            no_address: Column | None = None) -> DataFrame:
    """Append the geo columns for ``ip_col`` by a left join on exact address text.

    ``no_address`` marks rows that stand for no single address (the 'other'
    row of a leaderboard); they get the same placeholder as a null address.
    The dimension has one row per address, so the join never multiplies rows.
    Spark picks the join strategy from measured sizes (adaptive execution
    turns it into a broadcast only when the side is actually small).
    """
    dim = dimension.select(F.col("ip").alias("_geo_ip"), F.col("success").alias("_g_success"),
                           F.col("country").alias("_g_country"), F.col("region").alias("_g_region"),
                           F.col("city").alias("_g_city"), F.col("org").alias("_g_org"),
                           F.col("isp").alias("_g_isp"))
    joined = rows.join(dim, rows[ip_col] == dim["_geo_ip"], "left")
    missing = F.col(ip_col).isNull()
    if no_address is not None:
        missing = missing | no_address
    matched = [F.col(c) for c in ["_g_success", "_g_country", "_g_region", "_g_city", "_g_org",
                                  "_g_isp"]]
    cols = []
    for name, when_missing, when_unknown, value in zip(GEO_COLUMNS, placeholder(MISSING_IP),
                                                       placeholder(UNKNOWN), matched):
        cols.append(F.when(missing, when_missing)
                    .when(F.col("_geo_ip").isNull(), when_unknown)
                    .otherwise(value).alias(name))
    return joined.select(*[F.col(c) for c in rows.columns], *cols)


def geo_enrich(valid: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per distinct client address seen in the logs (null included) with its geo columns."""
    return add_geo(valid.select("client_ip").distinct(), dimension)


def resolve_missing(valid: DataFrame, dimension: DataFrame, provider: DataFrame) -> DataFrame:
    """Log addresses (``ip``) with no answer in the dimension, and the provider's ``answer`` or null."""
    answer = F.struct("success", "message", "country", "region", "city", "connection").alias("answer")
    return (valid.where(F.col("client_ip").isNotNull())
            .select(F.col("client_ip").alias("ip")).distinct()
            .join(dimension.select("ip"), "ip", "left_anti")
            .join(provider.select("ip", answer), "ip", "left"))


def backfill_outcomes(resolved: DataFrame) -> DataFrame:
    """What became of each address of ``resolve_missing``.

    'stored' rows carry the provider's answer, which belongs into the
    changelog; 'failed' and 'unknown' rows carry placeholders.
    """
    found, ok = F.col("answer").isNotNull(), F.col("answer.success")

    def pick(field: str, otherwise: Column) -> Column:
        return F.when(found & ok, F.col(f"answer.{field}")).otherwise(otherwise)

    dash, null = F.lit(UNKNOWN), F.lit(None).cast("string")
    return resolved.select(
        "ip", F.when(found & ok, "stored").when(found, "failed").otherwise("unknown").alias("outcome"),
        F.coalesce(found & ok, F.lit(False)).alias("success"),
        pick("country", F.when(found, F.lit(FAILED)).otherwise(dash)).alias("country"),
        pick("region", dash).alias("region"), pick("city", null).alias("city"),
        pick("connection.org", dash).alias("org"), pick("connection.isp", dash).alias("isp"))


def backfill_messages(resolved: DataFrame) -> DataFrame:
    """Successful answers of ``resolve_missing`` as changelog messages, keyed by address.

    ``value`` is the provider's answer as a JSON object (null fields left
    out) that names the backfill as its source.
    """
    payload = F.to_json(F.struct("ip", "answer.*", F.lit(BACKFILL).alias("answered_by")))
    return resolved.where("answer.success").select("ip", F.col("ip").alias("msg_key"), payload.alias("value"))


def geo_owner_changes(answers: DataFrame) -> DataFrame:
    """Consecutive successful answers of one address whose country or ISP differ."""
    ok = answers.where(F.col("success") == F.lit(True))
    w = Window.partitionBy("ip").orderBy("feed_offset")
    pairs = ok.select(
        "ip", F.lag("feed_offset").over(w).alias("from_offset"),
        F.col("feed_offset").alias("to_offset"),
        F.lag("country").over(w).alias("from_country"), F.col("country").alias("to_country"),
        F.lag("isp").over(w).alias("from_isp"), F.col("isp").alias("to_isp"))
    changed = (~F.col("from_country").eqNullSafe(F.col("to_country"))
               | ~F.col("from_isp").eqNullSafe(F.col("to_isp")))
    return pairs.where(F.col("from_offset").isNotNull() & changed)


# Reference SQL (DuckDB) over a view named geo_feed. DuckDB's JSON reader is
# stricter than needed for trailing text, so the reference keeps only the
# object that starts the message.
_ANSWERS_CTE = """
parsed AS (
  SELECT feed_offset, kafka_ts, msg_key, value, TRY_CAST(value AS JSON) AS j FROM geo_feed),
answers AS (
  SELECT feed_offset, kafka_ts, msg_key, j->>'ip' AS ip, TRY_CAST(j->>'success' AS BOOLEAN) AS success,
         j->>'message' AS message, j->>'country' AS country, j->>'region' AS region,
         j->>'city' AS city, j->'connection'->>'org' AS org, j->'connection'->>'isp' AS isp,
         j->'connection'->>'domain' AS domain
  FROM parsed WHERE json_type(j) = 'OBJECT' AND j->>'ip' IS NOT NULL)"""

PARSE_GEO_ANSWERS_SQL = f"WITH {_ANSWERS_CTE}\nSELECT * FROM answers"

REJECTED_GEO_ANSWERS_SQL = f"""
WITH {_ANSWERS_CTE}
SELECT feed_offset,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed' ELSE 'missing_ip' END AS reason,
       value
FROM parsed WHERE feed_offset NOT IN (SELECT feed_offset FROM answers)
"""

_LATEST_CTE = """
latest AS (
  SELECT ip, arg_max(struct_pack(success := success, message := message, country := country,
         region := region, city := city, org := org, isp := isp, domain := domain,
         feed_offset := feed_offset), feed_offset) AS a
  FROM answers GROUP BY ip),
geo AS (SELECT ip, a.success, a.message, a.country, a.region, a.city, a.org, a.isp, a.domain,
               a.feed_offset FROM latest)"""

GEO_LATEST_SQL = f"WITH {_ANSWERS_CTE}, {_LATEST_CTE}\nSELECT * FROM geo"


def geo_columns_sql(missing: str = "r.client_ip IS NULL") -> str:
    """Geo columns for a relation ``r`` left-joined to ``geo g`` on the address."""
    none = f"({missing}) OR g.ip IS NULL"
    return f"""
  CASE WHEN {none} THEN false ELSE g.success END AS geo_success,
  CASE WHEN {missing} THEN 'MissingIP' WHEN g.ip IS NULL THEN '-' ELSE g.country END AS geo_country,
  CASE WHEN {none} THEN '-' ELSE g.region END AS geo_region,
  CASE WHEN {none} THEN NULL ELSE g.city END AS geo_city,
  CASE WHEN {none} THEN '-' ELSE g.org END AS geo_org,
  CASE WHEN {none} THEN '-' ELSE g.isp END AS geo_isp"""


GEO_CTES = f"{_ANSWERS_CTE}, {_LATEST_CTE}"

GEO_ENRICH_SQL = f"""
WITH {VALID_CTE}, {_ANSWERS_CTE}, {_LATEST_CTE}
SELECT r.client_ip, {geo_columns_sql()}
FROM (SELECT DISTINCT client_ip FROM valid) r LEFT JOIN geo g ON r.client_ip = g.ip
"""

GEO_BACKFILL_SQL = f"""
WITH {VALID_CTE}, {_ANSWERS_CTE}, {_LATEST_CTE},
missing AS (SELECT DISTINCT client_ip AS ip FROM valid
            WHERE client_ip IS NOT NULL AND client_ip NOT IN (SELECT ip FROM geo))
SELECT m.ip,
  CASE WHEN p.ip IS NULL THEN 'unknown' WHEN p.success THEN 'stored' ELSE 'failed' END AS outcome,
  coalesce(p.success, false) AS success,
  CASE WHEN p.ip IS NULL THEN '-' WHEN p.success THEN p.country ELSE 'Err' END AS country,
  CASE WHEN p.ip IS NOT NULL AND p.success THEN p.region ELSE '-' END AS region,
  CASE WHEN p.ip IS NOT NULL AND p.success THEN p.city END AS city,
  CASE WHEN p.ip IS NOT NULL AND p.success THEN p.connection.org ELSE '-' END AS org,
  CASE WHEN p.ip IS NOT NULL AND p.success THEN p.connection.isp ELSE '-' END AS isp
FROM missing m LEFT JOIN geo_provider p ON m.ip = p.ip
"""

GEO_OWNER_CHANGES_SQL = f"""
WITH {_ANSWERS_CTE},
pairs AS (
  SELECT ip, lag(feed_offset) OVER w AS from_offset, feed_offset AS to_offset,
         lag(country) OVER w AS from_country, country AS to_country,
         lag(isp) OVER w AS from_isp, isp AS to_isp
  FROM answers WHERE success WINDOW w AS (PARTITION BY ip ORDER BY feed_offset))
SELECT * FROM pairs
WHERE from_offset IS NOT NULL
  AND (from_country IS DISTINCT FROM to_country OR from_isp IS DISTINCT FROM to_isp)
"""

GEO_BACKFILL_REFRESH_SQL = f"""
WITH {VALID_CTE}, {_ANSWERS_CTE}, {_LATEST_CTE}
SELECT * EXCLUDE (feed_offset), 'feed' AS source FROM geo
UNION ALL
SELECT ip, success, message, country, region, city, connection.org, connection.isp, connection.domain, 'backfill'
FROM geo_provider
WHERE success AND ip IN (SELECT client_ip FROM valid) AND ip NOT IN (SELECT ip FROM geo)
"""
