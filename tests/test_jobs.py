"""Batch jobs with sinks: idempotent ingest, dimension upserts, publishing and
source options."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from gatewatch.operators import geo
from gatewatch.plans import batch
from gatewatch.sources.sinks import publish_messages
from tests.conftest import rows_of


def test_publish_to_files(spark, sf001):
    board = batch.top_traffic(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="gatewatch-pub-"), "messages")
    from gatewatch.operators.export import leaderboard_messages
    publish_messages(leaderboard_messages(board), path=path)
    written = [json.loads(r.value) for r in spark.read.text(path).collect()]
    want = [{k: v for k, v in r.asDict().items() if v is not None} for r in board.collect()]
    def key(d):
        return d["window_ts"], d["rank"]

    assert sorted(written, key=key) == sorted(want, key=key)


def test_command_line_runs_a_query(spark, sf001):
    from gatewatch.__main__ import BATCH_QUERIES, main
    assert all(hasattr(batch, name) for name in BATCH_QUERIES)
    out = os.path.join(tempfile.mkdtemp(prefix="gatewatch-cli-"), "top")
    assert main(["run", "top_traffic", "--tables", sf001, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(batch.top_traffic(spark, sf001))
