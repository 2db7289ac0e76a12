"""Lost messages: gaps inside and between stretches of offsets."""

from __future__ import annotations

import pytest

from gatewatch.operators.losses import lost_message_report


@pytest.mark.parametrize("stretch", [1, 4, 1000])
def test_gaps_do_not_depend_on_stretches(spark, stretch):
    offsets = [(0, o) for o in (3, 4, 7, 7, 8, 11, 20, 29, 30)] + [(1, 5), (1, 5), (1, 5)]
    rows = spark.createDataFrame(offsets, "kafka_partition int, kafka_offset bigint")
    got = [tuple(r) for r in lost_message_report(rows, stretch).orderBy("kafka_partition").collect()]
    # Offsets 12-19 and 21-28 are equally long gaps; the lower one is named.
    assert got == [(0, 3, 30, 8, 20, 4, 8, 12, 1), (1, 5, 5, 1, 0, 0, 0, None, 2)]


def test_no_landed_rows(spark):
    empty = spark.createDataFrame([], "kafka_partition int, kafka_offset bigint")
    assert lost_message_report(empty).count() == 0
