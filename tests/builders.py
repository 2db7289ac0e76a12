"""Small landed-log tables built inside tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

_S = T.StringType()
ACCESS_LOGS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("client_ip", _S), T.StructField("request_uri_host", _S),
    T.StructField("started_at", T.LongType()), T.StructField("namespace", _S),
    T.StructField("datacenter", _S), T.StructField("consumer_tags", _S),
    T.StructField("authenticated_entity", T.StructType([T.StructField("id", _S)])),
    T.StructField("request", T.StructType([T.StructField("headers", T.StructType([
        T.StructField("host", _S), T.StructField("x-auth-jti", _S),
        T.StructField("x-auth-sub", _S)]))])),
    T.StructField("response", T.StructType([T.StructField("status", T.IntegerType())])),
    T.StructField("consumer", T.StructType([T.StructField("username", _S)])),
    T.StructField("latencies", T.StructType([T.StructField("request", T.IntegerType())])),
])


def log(offset: int, ip: str | None, started_at: int, latency: int = 0, status: int = 200,
        sub: str | None = None, host: str | None = "api.example", ns: str | None = "ns",
        arrival_ms: int | None = None, partition: int = 0, entity: str | None = None,
        user: str | None = None, tags: str | None = None, dc: str | None = None) -> tuple:
    arrival = arrival_ms if arrival_ms is not None else started_at + latency + 10 * offset
    ts = datetime.fromtimestamp(arrival / 1000, tz=timezone.utc).replace(tzinfo=None)
    return (partition, offset, ts, ip, host, started_at, ns, dc, tags, (entity,),
            ((host, None, sub),), (status,), (user,), (latency,))


def logs_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA)
