"""Removal of repeated requests and recovery of malformed messages (all messages are made up)."""

from __future__ import annotations
from gatewatch.operators.logs import MESSAGE_KEY, valid_access_logs, valid_copies
from gatewatch.plans.clean_up import land_recovered, remove_retries, without
from gatewatch.session import new_folder
from tests.builders import log, logs_frame
from tests.conftest import rows_of


def test_repeats_leave_the_logs_once(spark):
    rows = [log(1, "a", 1000, arrival_ms=3000), log(2, "a", 1000, arrival_ms=2500), log(3, "a", 1000, arrival_ms=9000),
            log(4, "a", 1000, arrival_ms=2000, tags=""), log(5, None, 1000), log(6, None, 1000, partition=1)]
    valid, removed = valid_access_logs(logs_frame(spark, rows)), new_folder(spark, "removed")
    want = [(0, 1, 0, 2, 500), (0, 3, 0, 2, 6500), (1, 6, 0, 5, 10)]
    for _ in range(2):
        assert rows_of(remove_retries(valid, removed)) == want
        assert spark.read.parquet(removed).count() == 3
    left = without(valid, removed, MESSAGE_KEY)
    assert sorted(r.kafka_offset for r in left.collect()) == [2, 4, 5]
    assert rows_of(left.unionByName(spark.read.parquet(removed))) == rows_of(valid)
    assert remove_retries(left, new_folder(spark, "removed")).count() == 0


def test_replayed_copies_are_no_repeats(spark):
    """Copies of a message may stay in the input, so that whole rows needn't be shuffled to drop them."""
    rows = [log(1, "a", 1000, arrival_ms=2000), log(2, "a", 1000, arrival_ms=3000), log(3, "b", 1000)]
    copies, removed = valid_copies(logs_frame(spark, rows + rows)), new_folder(spark, "removed")
    assert rows_of(remove_retries(copies, removed)) == [(0, 2, 0, 1, 1000)]
    assert spark.read.parquet(removed).count() == 1
