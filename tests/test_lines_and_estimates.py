"""Raw-line parsing against a plain-Python parser; estimates within their error
bounds; credential groups against a union-find."""

from __future__ import annotations

import collections
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from gatewatch.operators import logs
from gatewatch.plans import batch
from tests.brute_force import parse_line
from tests.conftest import duck

COLUMNS = ["client_ip", "request_uri_host", "started_at", "namespace", "datacenter",
           "consumer_tags", "entity_id", "header_host", "auth_jti", "auth_sub", "http_status",
           "consumer_username", "latency_ms", "event_ms"]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder missing")
    return path


def test_lines_match_plain_parser(spark, folder):
    messages, copies = {}, collections.Counter()
    for r in pq.read_table(os.path.join(folder, "gateway_lines.parquet")).to_pylist():
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        copies[key] += 1
        messages.setdefault(key, r)
    want_ok, want_bad = {}, {}
    for key, r in messages.items():
        reason, row = parse_line(r["value"])
        (want_bad.__setitem__(key, reason) if reason else want_ok.__setitem__(key, row))
    got = {(r.topic, r.kafka_partition, r.kafka_offset): r
           for r in batch.parse_log_lines(spark, folder).collect()}
    assert set(got) == set(want_ok)
    for key, row in want_ok.items():
        assert {c: got[key][c] for c in COLUMNS} == row
    rejected = {(r.topic, r.kafka_partition, r.kafka_offset): r.reason
                for r in batch.rejected_log_lines(spark, folder).collect()}
    assert rejected == want_bad
    report = {r.topic: r for r in batch.ingest_quality_report(spark, folder).collect()}
    for topic, r in report.items():
        keys = [k for k in messages if k[0] == topic]
        assert r.messages == len(keys)
        assert r.landed == sum(k in want_ok for k in keys)
        assert r.malformed == sum(want_bad.get(k) == "malformed" for k in keys)
        assert r.redelivered == sum(copies[k] - 1 for k in keys)
        assert r.landed + r.malformed + r.missing_started_at + r.missing_latencies \
            + r.missing_response == r.messages


def _valid_pandas(folder):
    frame = duck(folder).sql(logs.VALID_ACCESS_LOGS_SQL).df()
    frame["window_ts"] = frame.event_ms - frame.event_ms % 15000 + 14999
    return frame


def test_distinct_estimates(spark, sf001):
    valid = _valid_pandas(sf001)
    exact = valid.groupby("window_ts").agg(n=("client_ip", "size"), d=("client_ip", "nunique"))
    got = {r.window_ts: r for r in batch.approx_distinct_ips_per_window(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for w, r in exact.iterrows():
        assert got[w].request_count == r.n
        assert abs(got[w].distinct_ips_estimate - r.d) <= max(1 if r.d < 20 else 0, 0.05 * r.d)
    usage = {(r.window_ts, r.auth_sub): r for r in batch.credential_usage(spark, sf001).collect()}
    spread = {(r.window_ts, r.auth_sub): r
              for r in batch.approx_credential_spread(spark, sf001).collect()}
    assert set(spread) == set(usage)
    for k, u in usage.items():
        assert spread[k].request_count == u.request_count
        assert abs(spread[k].ip_count_estimate - u.ip_count) <= max(
            1 if u.ip_count < 20 else 0, 0.05 * u.ip_count)


def test_top_talkers(spark, sf001):
    valid = _valid_pandas(sf001)
    n, counts = len(valid), valid.client_ip.value_counts()
    got = {r.client_ip: r for r in batch.approx_top_talkers(spark, sf001).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert "198.51.100.77" in got
    for ip, r in got.items():
        assert counts[ip] >= 0.005 * n
        assert abs(r.request_count_estimate - counts[ip]) <= 0.005 * n
        assert r.share_estimate == pytest.approx(r.request_count_estimate / n)


def test_delay_quantiles(spark, sf001):
    valid = _valid_pandas(sf001)
    arrival = valid.kafka_ts.map(lambda t: int(t.timestamp() * 1000))
    valid["delay"] = arrival - valid.event_ms
    for r in batch.arrival_delay_quantiles(spark, sf001).collect():
        group = valid[valid.datacenter.isna()] if r.datacenter is None \
            else valid[valid.datacenter == r.datacenter]
        d = np.sort(group.delay.values)
        n = len(d)
        assert (r.messages, r.min_ms, r.max_ms) == (n, d[0], d[-1])
        assert r.min_ms <= r.p50_ms <= r.p95_ms <= r.p99_ms <= r.max_ms
        for q, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            lo, hi = np.searchsorted(d, v, "left") + 1, np.searchsorted(d, v, "right")
            assert v in set(d.tolist())
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_linked_groups_match_union_find(spark, sf001):
    valid = _valid_pandas(sf001)
    edges = valid[valid.auth_sub.notna() & valid.client_ip.notna()][["auth_sub", "client_ip"]]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, ip in edges.itertuples(index=False):
        a, b = find(("s", s)), find(("i", ip))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(lambda: (set(), set()))
    for s, ip in edges.itertuples(index=False):
        groups[find(("s", s))][0].add(s)
        groups[find(("s", s))][1].add(ip)
    want = {s: (min(ss), len(ss), len(ii)) for ss, ii in groups.values() for s in ss}
    got = {r.auth_sub: (r.group_id, r.group_subjects, r.group_ips)
           for r in batch.linked_credential_groups(spark, sf001).collect()}
    assert got == want


def test_rejects_by_window(spark, folder):
    rejected = batch.rejected_log_lines(spark, folder).collect()
    want = collections.Counter(
        (r.topic, r.reason, (lambda ms: ms - ms % 15000 + 14999)(int(r.kafka_ts.timestamp() * 1000)))
        for r in rejected)
    got = {(r.topic, r.reason, r.window_ts): r.rejected
           for r in batch.rejects_by_window(spark, folder).collect()}
    assert got == dict(want)
