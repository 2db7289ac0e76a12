"""Live jobs equal their batch counterparts for any micro-batch split, and a
stop and restart from the checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile
import time

from gatewatch.operators import lateness, logs, traffic
from gatewatch.plans import batch
from gatewatch.streaming import logs as live
from tests.builders import log, logs_frame
from tests.conftest import rows_of


def _write_batches(spark, frame, folder, parts, start_index=0):
    """Write ``frame`` in arrival order as ``parts`` files with rising modification times."""
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    tmp = os.path.join(tempfile.mkdtemp(prefix="gatewatch-parts-"), "data")
    frame.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(tmp)
    names = sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    base = time.time() - 10_000 + start_index * 100
    for i, name in enumerate(names):
        target = os.path.join(folder, f"b{start_index:03d}-{i:03d}.parquet")
        os.replace(os.path.join(tmp, name), target)
        os.utime(target, (base + i, base + i))


def _run(spark, folder, schema, pipeline, checkpoint):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    query = (stream.writeStream.foreachBatch(pipeline.process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def test_stream_equals_batch_across_restart(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "access_logs.parquet"))
    cut = raw.selectExpr("percentile_approx(unix_millis(kafka_ts), 0.5)").first()[0]
    first = raw.where(f"unix_millis(kafka_ts) <= {cut}")
    second = raw.where(f"unix_millis(kafka_ts) > {cut}")
    root = tempfile.mkdtemp(prefix="gatewatch-stream-test-")
    source = os.path.join(root, "source")
    os.makedirs(source)
    board, late, spikes = live.EventLeaderboard(10), live.LateRecords(), live.FailureSpikeAlerts()
    handlers = [board, late, spikes]
    checkpoint = os.path.join(root, "checkpoint")

    _write_batches(spark, first, source, 3, 0)
    _run(spark, source, raw.schema, live.GatewayLogStream(spark, root + "/state", handlers),
         checkpoint)
    # A new job object, as after a restart, continues from the checkpoint.
    _write_batches(spark, second, source, 3, 1)
    pipeline = live.GatewayLogStream(spark, root + "/state", handlers)
    _run(spark, source, raw.schema, pipeline, checkpoint)
    pipeline.drain()
    pipeline.drain()

    valid = logs.valid_access_logs(raw)
    want_board = traffic.top_traffic(lateness.on_time(valid), 10)
    assert rows_of(pipeline.output(board).select(*want_board.columns)) == rows_of(want_board)
    assert rows_of(pipeline.output(late)) == rows_of(batch.late_records(spark, sf001))
    from gatewatch.operators import alerts
    want_spikes = alerts.failure_spike_alerts(lateness.on_time(valid))
    assert rows_of(pipeline.output(spikes)) == rows_of(want_spikes)


def test_partitions_read_at_different_speeds_lose_nothing(spark):
    """Partition 1 is far behind at first, then idle too long, and catches up at the end."""
    rows = [log(i, f"ip{i % 3}", 1_000_000 + 4_000 * i, partition=i % 2, status=500 if i % 3 else 200) for i in range(60)]
    order = [rows[0:40:2], rows[1:9:2], rows[40::2], rows[9:31:2], rows[31::2]]
    board, errors = live.ArrivalLeaderboard("board", 2), live.ArrivalLeaderboard("errors", 2, errors_only=True)
    root = tempfile.mkdtemp(prefix="gatewatch-speeds-test-")
    pipeline = live.GatewayLogStream(spark, root, [board, errors], idle_ms=100_000)
    windows = []
    for batch_id, part in enumerate(order):
        pipeline.process(logs_frame(spark, part), batch_id)
        windows.append({r.window_ts for r in pipeline.output(board).collect()})
    # The second partition held its windows open, until it counted as idle.
    assert len(windows[1]) < len(windows[2])
    pipeline.process(logs_frame(spark, order[-1]), len(order) - 1)
    pipeline.drain()
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    want = traffic.top_traffic(valid, 2, clock=traffic.ARRIVAL_CLOCK)
    assert rows_of(pipeline.output(board).select(*want.columns)) == rows_of(want)
    assert rows_of(pipeline.output(errors).select(*want.columns)) == rows_of(traffic.top_errors(valid, 2))


def test_state_stays_level(spark):
    """A batch reads the state that the one before it left, and older state is gone."""
    handlers = [live.EventLeaderboard(2), live.ErrorRateAlerts(), live.IngestCounter()]
    root = tempfile.mkdtemp(prefix="gatewatch-state-test-")
    pipeline = live.GatewayLogStream(spark, root, handlers)
    sizes = []
    for i in range(8):
        pipeline.process(logs_frame(spark, [log(i, f"ip{i}", 1_000_000 + 20_000 * i, arrival_ms=1_000_000 + 20_000 * i)]), i)
        sizes.append(pipeline.tables.state("event_board_counts", live.COUNTS_SCHEMA, i + 1).count())
    assert max(sizes) <= 2
    for name in ("event_board_counts", "error_rate_alerts_counts", "ingest_counter_counts", "marks", "clocks"):
        assert pipeline.tables.committed_batches(name) == [6, 7]
    pipeline.drain()
    assert pipeline.output(handlers[2]).agg({"ingested": "sum", "ingested_total": "max"}).first() == (8, 8)


def test_replayed_messages_count_once_within_and_across_batches(spark):
    rows = [log(i, f"ip{i % 3}", 1_000_000 + 4_000 * i) for i in range(20)]
    board, counter = live.EventLeaderboard(5), live.IngestCounter()
    pipeline = live.GatewayLogStream(spark, tempfile.mkdtemp(prefix="gatewatch-copies-test-"), [board, counter])
    pipeline.process(logs_frame(spark, rows[:12] + rows[3:9]), 0)
    pipeline.process(logs_frame(spark, rows[5:] + rows[15:]), 1)
    pipeline.drain()
    assert pipeline.output(counter).agg({"ingested": "sum"}).first()[0] == 20
    assert pipeline.output(board).agg({"request_count": "sum"}).first()[0] == 20
