"""Validation of landed gateway logs.

A landed row is one delivered Kafka message. Replays repeat the whole row
under the same (partition, offset) and count once; a producer retry repeats
the payload under a new offset and counts again. A message without a start
time, a latency block or a response block cannot be placed in time or
classified, so it goes to the quarantine with a reason instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.time import to_timestamp
from gatewatch.session import spread

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]

# Columns of a validated log row, in output order.
LOG_COLUMNS = [
    "kafka_partition", "kafka_offset", "kafka_ts", "client_ip", "request_uri_host",
    "started_at", "namespace", "datacenter", "consumer_tags", "entity_id",
    "header_host", "auth_jti", "auth_sub", "http_status", "consumer_username",
    "latency_ms", "event_ms", "event_time",
]

# Reasons, in the order they are tested.
REASON_STARTED_AT = "missing_started_at"
REASON_LATENCIES = "missing_latencies"
REASON_RESPONSE = "missing_response"


def required_present() -> F.Column:
    return (F.col("started_at").isNotNull() & F.col("latencies").isNotNull()
            & F.col("response").isNotNull())


def flatten_payload(df: DataFrame) -> DataFrame:
    """Nested gateway payload columns as flat typed columns.

    Missing status and latency read as 0; event time is request completion,
    ``started_at + latency``.
    """
    latency = F.coalesce(F.col("latencies.request"), F.lit(0)).cast("int")
    event_ms = F.try_add(F.col("started_at"), latency).cast("bigint")
    return df.select(
        F.col("kafka_partition"), F.col("kafka_offset"), F.col("kafka_ts"),
        F.col("client_ip"), F.col("request_uri_host"), F.col("started_at"),
        F.col("namespace"), F.col("datacenter"), F.col("consumer_tags"),
        F.col("authenticated_entity.id").alias("entity_id"),
        F.col("request.headers.host").alias("header_host"),
        F.col("request.headers.`x-auth-jti`").alias("auth_jti"),
        F.col("request.headers.`x-auth-sub`").alias("auth_sub"),
        F.coalesce(F.col("response.status"), F.lit(0)).cast("int").alias("http_status"),
        F.col("consumer.username").alias("consumer_username"),
        latency.alias("latency_ms"),
        event_ms.alias("event_ms"),
        to_timestamp(event_ms).alias("event_time"),
    )


def valid_access_logs(access_logs: DataFrame, rows: int = 0) -> DataFrame:
    """One typed row per distinct delivered message that carries the required fields.

    Replayed copies repeat the whole row, so the filter runs before the
    de-duplication and the shuffle only moves rows that survive it. The
    de-duplication is keyed on (partition, offset) with a map-side partial
    step, so a message replayed many times collapses before the shuffle, and
    Catalyst prunes every column a caller does not use down to the scan.

    ``rows`` is about how many rows there are. Large tables are dealt to more
    tasks (see ``session.spread``), and copies then meet after the shuffle.
    """
    return spread(flatten_payload(access_logs.where(required_present())), rows, *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def valid_copies(access_logs: DataFrame) -> DataFrame:
    """Validated rows before de-duplication: replayed copies included.

    Enough for aggregates that copies cannot change (a maximum, a set), and
    it needs no shuffle.
    """
    return flatten_payload(access_logs.where(required_present()))


def rejected_access_logs(access_logs: DataFrame) -> DataFrame:
    """Distinct messages lacking started_at, latencies or response, with the first reason."""
    reason = (F.when(F.col("started_at").isNull(), F.lit(REASON_STARTED_AT))
              .when(F.col("latencies").isNull(), F.lit(REASON_LATENCIES))
              .otherwise(F.lit(REASON_RESPONSE)))
    return (access_logs.where(~required_present())
            .select("kafka_partition", "kafka_offset", "kafka_ts", "client_ip",
                    reason.alias("reason"))
            .dropDuplicates(MESSAGE_KEY))


# Reference SQL (DuckDB) over a view named access_logs.
VALID_ACCESS_LOGS_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, client_ip, request_uri_host, started_at,
       namespace, datacenter, consumer_tags,
       authenticated_entity.id AS entity_id,
       request.headers.host AS header_host,
       request.headers."x-auth-jti" AS auth_jti,
       request.headers."x-auth-sub" AS auth_sub,
       CAST(coalesce(response.status, 0) AS INTEGER) AS http_status,
       consumer.username AS consumer_username,
       CAST(coalesce(latencies.request, 0) AS INTEGER) AS latency_ms,
       CAST(started_at + coalesce(latencies.request, 0) AS BIGINT) AS event_ms,
       CAST(epoch_ms(CAST(started_at + coalesce(latencies.request, 0) AS BIGINT)) AS TIMESTAMPTZ)
           AS event_time
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM access_logs)
WHERE started_at IS NOT NULL AND latencies IS NOT NULL AND response IS NOT NULL
"""

REJECTED_ACCESS_LOGS_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, client_ip,
       CASE WHEN started_at IS NULL THEN 'missing_started_at'
            WHEN latencies IS NULL THEN 'missing_latencies'
            ELSE 'missing_response' END AS reason
FROM (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM access_logs)
WHERE started_at IS NULL OR latencies IS NULL OR response IS NULL
"""


# A common table expression named ``valid`` for reference SQL built on it.
VALID_CTE = f"valid AS ({VALID_ACCESS_LOGS_SQL})"
