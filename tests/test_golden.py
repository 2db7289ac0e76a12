"""Hand-worked cases for leaderboards, credentials, rules, lateness and geo."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gatewatch.operators import export, geo, lateness, logs, traffic
from gatewatch.plans import batch
from tests.builders import log, logs_frame
from tests.conftest import rows_of

T0 = 1717799300110


def shared_case(spark):
    """Fifteen requests at one instant: two subjects, each from two addresses."""
    rows = [log(i, "0.1.2.3", T0, 20, 304, "sub-1234", "a.b.c", "abc") for i in range(2)]
    rows += [log(i, "0.1.2.3", T0, 20, 304, None, "a.b.c", "abc") for i in range(2, 12)]
    rows += [log(12, "9.9.2.3", T0, 20, 304, "sub-1234", "a.b.c", "abc"),
             log(13, "9.9.2.3", T0, 20, 304, "sub-5678", "a.b.c", "abc"),
             log(14, "10.9.2.3", T0, 20, 304, "sub-5678", "a.b.c", "abc")]
    return logs.valid_access_logs(logs_frame(spark, rows))


def test_traffic_leaderboard_of_shared_case(spark):
    board = sorted(traffic.top_traffic(shared_case(spark)).collect(), key=lambda r: r["rank"])
    assert [(r.window_ts, r.client_ip, r.success, r.request_count) for r in board] == [
        (1717799309999, "0.1.2.3", "OK", 12), (1717799309999, "9.9.2.3", "OK", 2),
        (1717799309999, "10.9.2.3", "OK", 1)]
    assert traffic.top_errors(shared_case(spark)).count() == 0


def test_other_row_and_ties(spark):
    rows = [log(0, "b", 1000), log(1, "b", 1001), log(2, "a", 1002), log(3, "c", 1003)]
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    two = sorted(traffic.top_traffic(valid, top_n=2).collect(), key=lambda r: r["rank"])
    # b leads; a and c tie at one request and the lower key keeps rank 2.
    assert [(r["rank"], r.client_ip, r.request_count) for r in two] == [
        (1, "b", 2), (2, "a", 1), (3, "other", 1)]
    assert two[2].namespace == "-" and two[2].success == "NA"
    three = traffic.top_traffic(valid, top_n=3).collect()
    assert len(three) == 3 and "other" not in {r.client_ip for r in three}


def test_status_classes_and_error_filter(spark):
    rows = [log(i, f"ip{s}", 1000 + i, status=s) for i, s in enumerate([199, 200, 399, 400, 429])]
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    classes = {r.client_ip: r.success for r in traffic.traffic_counts(valid).collect()}
    assert classes == {"ip199": "Error", "ip200": "OK", "ip399": "OK", "ip400": "Error",
                       "ip429": "Error"}
    errors = {r.client_ip for r in traffic.top_errors(valid).collect()}
    assert errors == {"ip400", "ip429"}


def test_event_time_is_completion(spark):
    valid = logs.valid_access_logs(logs_frame(spark, [log(0, "x", 14990, latency=10)]))
    assert traffic.traffic_counts(valid).first().window_ts == 29999


def test_lateness_boundary(spark):
    late = logs_frame(spark, [log(0, "x", 15999, arrival_ms=50_000),
                              log(1, "y", 100, arrival_ms=50_001)])
    on_time = logs_frame(spark, [log(0, "x", 15998, arrival_ms=50_000),
                                 log(1, "y", 100, arrival_ms=50_001)])
    got = lateness.late_records(logs.valid_access_logs(late)).collect()
    assert [(r.client_ip, r.high_water_ms, r.window_ts) for r in got] == [("y", 15999, 14999)]
    assert lateness.late_records(logs.valid_access_logs(on_time)).count() == 0


def test_lateness_ignores_block_count(spark):
    rows = [log(i, f"ip{i % 7}", 1_000_000 + ((i * 7919) % 50_000), arrival_ms=2_000_000 + i)
            for i in range(400)]
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    one = {(r.kafka_offset, r.high_water_ms) for r in
           lateness.with_high_water(valid, blocks=1).collect()}
    many = {(r.kafka_offset, r.high_water_ms) for r in
            lateness.with_high_water(valid, blocks=37).collect()}
    assert one == many


def test_lateness_shares_a_crowded_timestamp(spark):
    # Half of all messages carry the same broker time, from three partitions.
    rows = [log(i, f"ip{i % 7}", 1_000_000 + ((i * 7919) % 50_000), partition=i % 3,
                arrival_ms=2_000_000 + (0 if 100 <= i < 300 else i - 200)) for i in range(400)]
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    marks, top = {}, None
    for r in sorted(valid.collect(), key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset)):
        marks[r.kafka_offset] = top
        top = max(r.event_ms, top or 0)
    assert {r.kafka_offset: r.high_water_ms for r in lateness.with_high_water(valid, blocks=20).collect()} == marks
    cuts = lateness.find_blocks(valid, 20)
    assert len(cuts.crowded) == 1
    assert max(r["count"] for r in lateness.with_block(valid, cuts).groupBy("_block").count().collect()) <= 40


def test_geo_placeholders_and_latest_answer(spark):
    # Made-up changelog: two versions for one address and one truncated message.
    feed = spark.createDataFrame([
        (1, None, "1.1.1.1", '{"ip": "1.1.1.1", "success": true, "country": "Old", "connection": {"isp": "A"}}'),
        (2, None, "1.1.1.1", '{"ip": "1.1.1.1", "success": true, "country": "New", "connection": {"isp": "B"}}'),
        (3, None, "x", '{"ip": "2.2.2.2", "succ'),
    ], "feed_offset long, kafka_ts timestamp, msg_key string, value string")
    dim = geo.geo_latest(feed)
    assert [(r.ip, r.country, r.isp) for r in dim.collect()] == [("1.1.1.1", "New", "B")]
    rows = spark.createDataFrame([("1.1.1.1", 1), ("9.9.9.9", 2), (None, 3), ("other", 11)],
                                 "client_ip string, rank int")
    got = {r["rank"]: (r.geo_success, r.geo_country, r.geo_region, r.geo_city)
           for r in geo.add_geo(rows, dim, no_address=F.col("rank") == 11).collect()}
    assert got == {1: (True, "New", None, None), 2: (False, "-", "-", None),
                   3: (False, "MissingIP", "-", None), 11: (False, "MissingIP", "-", None)}
    rejected = geo.rejected_geo_answers(feed).collect()
    assert [(r.feed_offset, r.reason) for r in rejected] == [(3, "malformed")]


def test_json_messages_leave_out_nulls(spark):
    board = spark.createDataFrame([(29999, 1, None, "hé", "1.2.3.4", "OK", 5)],
                                  "window_ts long, rank int, namespace string, "
                                  "request_uri_host string, client_ip string, success string, "
                                  "request_count long")
    msg = export.leaderboard_messages(board).first().message
    assert json.loads(msg) == {"window_ts": 29999, "rank": 1, "request_uri_host": "hé",
                               "client_ip": "1.2.3.4", "success": "OK", "request_count": 5}


def test_gauge_samples_follow_the_leaderboard(spark, sf001):
    from gatewatch.plans import batch
    samples = batch.gauge_samples(spark, sf001).collect()
    board = batch.top_traffic_event_time(spark, sf001).collect()
    newest = max(r.window_ts for r in board)
    size = [s for s in samples if s.metric == "gateway_leaderboard_size"]
    assert [(s.window_ts, s.value) for s in size] == [
        (newest, float(sum(r.window_ts == newest for r in board)))]
    per_row = [s for s in samples if s.metric == "gateway_leaderboard_count"]
    assert sorted(s.value for s in per_row) == sorted(
        float(r.request_count) for r in board if r.window_ts == newest)


def test_linked_groups_follow_a_long_chain(spark):
    from gatewatch.operators import investigation
    # Made-up chain: subject i shares address i with subject i + 1.
    rows = [log(2 * i, f"ip{i}", 1000, sub=f"s{i:03d}") for i in range(40)]
    rows += [log(2 * i + 1, f"ip{i}", 1000, sub=f"s{i + 1:03d}") for i in range(40)]
    rows += [log(500, "lonely-ip", 1000, sub="z-alone")]
    valid = logs.valid_access_logs(logs_frame(spark, rows))
    got = {r.auth_sub: (r.group_id, r.group_subjects, r.group_ips)
           for r in investigation.linked_credential_groups(valid).collect()}
    assert got["z-alone"] == ("z-alone", 1, 1)
    assert {v for k, v in got.items() if k != "z-alone"} == {("s000", 41, 40)}


def test_late_records_move_whole_rows_once(spark, sf001):
    """Replayed copies are found in the sort by arrival, without a shuffle of their own."""
    landed = spark.read.parquet(f"{sf001}/access_logs.parquet")
    late = lateness.late_records(logs.valid_copies(landed), replays=True)
    assert rows_of(late) == rows_of(lateness.late_records(logs.valid_access_logs(landed)))
    plan = batch.late_records(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Aggregate [kafka_partition" not in plan

