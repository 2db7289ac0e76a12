"""Late messages folded back into a published leaderboard."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatewatch.operators import geo, lateness, traffic
from gatewatch.operators.ranking import with_rank
from gatewatch.plans import batch, corrections
from gatewatch.session import new_folder
from tests.conftest import rows_of


def test_corrected_board_counts_every_message(spark, sf001):
    valid, dimension = batch.load_valid_logs(spark, sf001), batch.load_geo_dimension(spark, sf001)
    path = new_folder(spark, "board")
    corrections.publish_windows(batch.top_traffic_event_time(spark, sf001), path)
    published = rows_of(corrections.published_board(spark, path))
    marked = lateness.with_lateness(valid)
    first = rows_of(corrections.correct_leaderboard(marked, dimension, path))
    board = corrections.published_board(spark, path)
    want = geo.add_geo(traffic.top_traffic(valid), dimension, no_address=traffic.is_other_row())
    want = rows_of(want.select(board.columns))
    assert rows_of(board) == want != published
    assert rows_of(corrections.correct_leaderboard(marked, dimension, path)) == first
    assert rows_of(corrections.published_board(spark, path)) == want


def test_windows_without_late_messages_keep_their_files(spark, sf001):
    marked = lateness.with_lateness(batch.load_valid_logs(spark, sf001))
    late = {r[0] for r in marked.where("is_late").select("window_ts").distinct().collect()}
    dimension, path = batch.load_geo_dimension(spark, sf001), new_folder(spark, "board")
    corrections.publish_windows(batch.top_traffic_event_time(spark, sf001), path)

    def files():
        rows = corrections.published_board(spark, path).select("window_ts", F.input_file_name()).distinct().collect()
        return {tuple(r) for r in rows if r[0] not in late}

    before = files()
    corrections.correct_leaderboard(marked, dimension, path)
    assert before and files() == before


@pytest.mark.parametrize("ranges", ["1", "8"])
def test_ranks_in_a_large_group(spark, ranges):
    # Made-up groups, one of which holds most rows.
    rows = [("big" if i % 9 else f"small{i % 4}", (i * 7919) % 5003) for i in range(5000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = with_rank(spark.createDataFrame(rows, "kind string, n int"), "kind", [F.desc("n")], "place").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, seen = [], Counter()
    for kind, n in sorted(rows, key=lambda r: -r[1]):
        seen[kind] += 1
        want.append((kind, n, seen[kind]))
    assert sorted(map(tuple, got)) == sorted(want)
