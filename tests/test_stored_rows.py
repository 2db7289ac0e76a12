"""Jobs that read the logs several times write them once, with only the columns they use."""

from __future__ import annotations

import tempfile

import pytest

from gatewatch.operators import traffic
from gatewatch.plans import batch
from gatewatch.streaming import logs as live
from tests.builders import log, logs_frame
from tests.conftest import rows_of

# Made-up requests of four addresses, some of them late.
ROWS = [log(i, f"ip{i % 4}", 1_000_000 + 4_000 * i - 30_000 * (i % 7 == 6), arrival_ms=1_000_000 + 4_000 * i) for i in range(30)]


def test_live_batches_store_what_their_handlers_read(spark):
    counter, errors = live.IngestCounter(), live.FailureSpikeAlerts()
    for handlers, more in ([counter], set()), ([counter, errors], {"client_ip", "http_status", "is_late"}):
        pipeline = live.GatewayLogStream(spark, tempfile.mkdtemp(prefix="gatewatch-columns-test-"), handlers)
        pipeline.process(logs_frame(spark, ROWS), 0)
        marked = spark.read.parquet(f"{pipeline.tables.path('marked')}/batch_id=0")
        assert set(marked.columns) == {"kafka_partition", "kafka_ts", "event_ms"} | more


def test_counted_keys_are_ranked_without_counting_them_again(spark):
    valid = batch.logs.valid_access_logs(logs_frame(spark, ROWS))
    board = traffic.rank_with_other(traffic.traffic_counts(valid), 2)
    assert rows_of(board) == rows_of(traffic.top_traffic(valid, 2))
    assert "Expand" not in board._jdf.queryExecution().optimizedPlan().toString()
