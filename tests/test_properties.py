"""Properties over generated logs (made-up rows with nulls, replays and
out-of-order arrival)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gatewatch.operators import lateness, logs, traffic
from tests.builders import ACCESS_LOGS_SCHEMA
from tests.conftest import rows_of

IPS = st.sampled_from(["10.0.0.1", "10.0.0.2", "10.0.0.3", "2001:db8::1", "", None])
HOSTS = st.sampled_from(["a.example", "b.example", " A.example:443", None])


@st.composite
def message(draw, offset):
    started = draw(st.one_of(st.none(), st.integers(1_000_000, 1_200_000)))
    latency = draw(st.one_of(st.none(), st.just((None,)), st.tuples(st.integers(0, 5000))))
    status = draw(st.one_of(st.none(), st.just((None,)),
                            st.tuples(st.sampled_from([101, 199, 200, 304, 399, 400, 429, 503]))))
    arrival = (started or 1_000_000) + draw(st.integers(-2_000, 60_000))
    ts = datetime.fromtimestamp(arrival / 1000, tz=timezone.utc).replace(tzinfo=None)
    sub = draw(st.sampled_from([None, "", "s1", "s2"]))
    return (draw(st.integers(0, 2)), offset, ts, draw(IPS), draw(HOSTS), started,
            draw(st.sampled_from(["ns", "NS", None])), None, None, (None,), ((None, None, sub),),
            status, (None,), latency)


@st.composite
def landed(draw):
    n = draw(st.integers(1, 40))
    rows = [draw(message(i)) for i in range(n)]
    replays = draw(st.lists(st.sampled_from(rows), max_size=5))
    return rows + replays


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(rows=landed(), top_n=st.integers(1, 4))
def test_leaderboard_laws(spark, rows, top_n):
    valid = logs.valid_access_logs(spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA))
    board = traffic.top_traffic(valid, top_n).collect()
    totals = Counter()
    for r in traffic.traffic_rows(valid).collect():
        totals[r.window_ts] += 1
    sums, sizes = Counter(), Counter()
    for r in board:
        sums[r.window_ts] += r.request_count
        sizes[r.window_ts] += 1
        assert 1 <= r["rank"] <= top_n + 1
    assert sums == totals
    assert all(size <= top_n + 1 for size in sizes.values())


@SETTINGS
@given(rows=landed())
def test_validation_and_lateness_partition_the_input(spark, rows):
    raw = spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA)
    keys = {(r[0], r[1]) for r in rows}
    valid = logs.valid_access_logs(raw)
    rejected = logs.rejected_access_logs(raw)
    valid_keys = {(r.kafka_partition, r.kafka_offset) for r in valid.collect()}
    rejected_keys = {(r.kafka_partition, r.kafka_offset) for r in rejected.collect()}
    assert not valid_keys & rejected_keys
    assert valid_keys | rejected_keys == keys
    marked = lateness.with_lateness(valid, blocks=3).collect()
    assert len(marked) == len(valid_keys)
    late = {(r.kafka_partition, r.kafka_offset) for r in marked if r.is_late}
    assert late == {(r.kafka_partition, r.kafka_offset)
                    for r in lateness.late_records(valid, blocks=5).collect()}


@SETTINGS
@given(rows=landed(), parts=st.integers(1, 7))
def test_results_ignore_partitioning(spark, rows, parts):
    raw = spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA)
    one = logs.valid_access_logs(raw.coalesce(1))
    many = logs.valid_access_logs(raw.repartition(parts))
    assert rows_of(traffic.top_traffic(one, 2)) == rows_of(traffic.top_traffic(many, 2))
    assert rows_of(lateness.late_records(one)) == rows_of(lateness.late_records(many))


@settings(max_examples=3, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=landed(), cuts=st.lists(st.integers(1, 60), min_size=1, max_size=3, unique=True))
def test_any_micro_batch_split_equals_batch(spark, rows, cuts):
    import tempfile

    from gatewatch.streaming import logs as live

    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    # Copies of one message stay in one batch: across batches the stream's
    # de-duplication removes them before this function sees them.
    inner = set()
    for c in cuts:
        while 0 < c < len(ordered) and ordered[c][:2] == ordered[c - 1][:2]:
            c += 1
        if 0 < c < len(ordered):
            inner.add(c)
    bounds = [0, *sorted(inner), len(ordered)]
    board, late = live.EventLeaderboard(3), live.LateRecords()
    pipeline = live.GatewayLogStream(spark, tempfile.mkdtemp(prefix="gatewatch-split-"),
                                     [board, late])
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        pipeline.process(spark.createDataFrame(ordered[lo:hi], ACCESS_LOGS_SCHEMA), batch_id)
    pipeline.drain()
    valid = logs.valid_access_logs(spark.createDataFrame(rows, ACCESS_LOGS_SCHEMA))
    want = traffic.top_traffic(lateness.on_time(valid), 3)
    assert rows_of(pipeline.output(board).select(*want.columns)) == rows_of(want)
    assert rows_of(pipeline.output(late)) == rows_of(lateness.late_records(valid))
