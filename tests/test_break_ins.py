"""Break-in alerts and address blocks against plain loops (all requests are made up)."""

from __future__ import annotations

import random

import pytest

from gatewatch.operators import break_ins
from gatewatch.operators.logs import valid_access_logs
from gatewatch.plans.response import publish_blocks
from gatewatch.session import new_folder
from tests.builders import log, logs_frame
from tests.conftest import rows_of


def expected_alerts(rows: list[tuple], period_ms: int, min_refusals: int) -> list[tuple]:
    """``rows``: (event_ms, arrival_ms, offset, address, status)."""
    pending, out = {}, []
    for at, _, offset, ip, status in sorted(rows):
        if status in (401, 403):
            pending.setdefault(ip, []).append(at)
        elif 200 <= status < 400:
            near = [t for t in pending.pop(ip, []) if t >= at - period_ms]
            if len(near) >= min_refusals:
                out.append((offset, ip, at, len(near), near[0]))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_alerts_equal_a_plain_loop(spark, seed):
    # One address sends most requests, and many share a millisecond.
    pick = random.Random(seed)
    rows = [(pick.randrange(1000, 1400), pick.randrange(5000, 5050), i, pick.choice("aaaab"),
             pick.choice([200, 302, 401, 401, 403, 403, 404, 500])) for i in range(1500)]
    frame = logs_frame(spark, [log(i, ip, at, status=status, arrival_ms=arrival) for at, arrival, i, ip, status in rows])
    got = break_ins.break_in_alerts(valid_access_logs(frame), period_ms=20, min_refusals=2)
    got = sorted((r.kafka_offset, r.client_ip, r.event_ms, r.refusals, r.first_refusal_ms) for r in got.collect())
    assert got == expected_alerts(rows, 20, 2) and got


def test_blocks_join_and_spare_known_addresses(spark):
    spikes = spark.createDataFrame([("a", 1000), ("a", 1100), ("b", 1000)], "client_ip string, window_ts bigint")
    alerts = spark.createDataFrame([("a", 1100), ("a", 1201), ("a", 1100)], "client_ip string, event_ms bigint")
    labels = spark.createDataFrame([("b", "cluster"), ("a", None), ("b", None)], "client_ip string, segment_ip string")
    blocks = break_ins.block_list(spikes, alerts, labels, block_ms=100)
    assert rows_of(blocks) == [("a", 1000, 1200, 2, 2), ("a", 1201, 1301, 0, 1)]


def test_blocks_are_sent_once(spark):
    blocks = spark.createDataFrame([("a", 1, 5, 1, 0), ("b", 2, 6, 0, 1)], "client_ip string, blocked_from_ms bigint, "
                                   "blocked_until_ms bigint, spike_findings bigint, break_in_findings bigint")
    table, messages = new_folder(spark, "blocks"), new_folder(spark, "messages")
    publish_blocks(blocks.where("client_ip = 'a'"), table, messages=messages)
    for _ in range(2):
        publish_blocks(blocks, table, messages=messages)
    assert rows_of(spark.read.parquet(table)) == rows_of(blocks)
    assert spark.read.text(messages).count() == 2
