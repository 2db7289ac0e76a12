"""Messages that are odd in type, time or order. All of them are made up for these tests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from gatewatch.operators import components, geo, logs
from gatewatch.streaming import logs as live

AT = datetime(2026, 10, 5, 9)
LINES = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"


def _line(offset, partition=0, at=AT, **payload):
    body = {"started_at": 1791190800000, "latencies": {"request": 5}, "response": {"status": 200}} | payload
    return "t", partition, offset, at, None, json.dumps(body)


def test_a_huge_start_time_is_kept(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "access_logs.parquet")).where(logs.required_present()).limit(1)
    row = logs.valid_access_logs(raw.selectExpr("* EXCEPT (started_at)", "10000000000000000L AS started_at")).first()
    assert row.started_at == 10 ** 16 and row.event_time is None


def test_messages_after_their_window_still_count(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "access_logs.parquet")).where(logs.required_present())
    one = raw.dropDuplicates(["kafka_partition", "kafka_offset"]).orderBy("kafka_ts").limit(2).collect()
    newer = one[1].asDict() | {"kafka_ts": one[0].kafka_ts + timedelta(minutes=2)}
    counter = live.IngestCounter()
    stream = live.GatewayLogStream(spark, str(tmp_path / "state"), [counter])
    for batch_id, row in enumerate([newer, one[0].asDict()]):
        stream.process(spark.createDataFrame([tuple(row[c] for c in raw.columns)], raw.schema), batch_id)
    stream.drain()
    assert max(r.ingested_total for r in stream.output(counter).collect()) == 2


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200),
                                                                                      (300, 300), (None, 5)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200, 202: 200}
