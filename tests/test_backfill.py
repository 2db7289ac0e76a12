"""The geo backfill: published answers always win, and no answer is appended twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatewatch.operators import geo
from gatewatch.plans import backfill, batch
from gatewatch.session import new_folder
from gatewatch.sources.tables import read_table
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return batch.load_valid_logs(spark, sf001), read_table(spark, sf001, "geo_feed"), read_table(spark, sf001, "geo_provider")


def test_running_again_changes_nothing(spark, sf001, tables):
    valid, feed, provider = tables
    appended, dimension = new_folder(spark, "changelog"), new_folder(spark, "dimension")
    # A run that was stopped halfway has appended some of the answers.
    outcomes = backfill.append_missing_answers(valid, feed, provider.where("ip < '2'"), appended)
    assert {"stored", "unknown"} <= {r.outcome for r in outcomes.collect()}
    for _ in range(2):
        outcomes = backfill.append_missing_answers(valid, feed, provider, appended)
        found = rows_of(backfill.refresh_dimension(feed, appended, dimension))
    keys = [r.msg_key for r in spark.read.parquet(appended).collect()]
    assert sorted(keys) == sorted(r.ip for r in outcomes.collect() if r.outcome == "stored")
    assert found == rows_of(batch.geo_backfill_refresh(spark, sf001))


def test_later_answers_replace_backfilled_ones(spark, sf001, tables):
    valid, feed, provider = tables
    appended = new_folder(spark, "changelog")
    early = feed.where("feed_offset % 3 = 0")
    backfill.append_missing_answers(valid, early, provider, appended)
    backfill.append_missing_answers(valid, feed, provider, appended)
    whole = backfill.refresh_dimension(feed, appended, new_folder(spark, "dimension"))
    assert rows_of(whole) == rows_of(batch.geo_backfill_refresh(spark, sf001))
    published = whole.where("source = 'feed'").drop("source")
    assert rows_of(published) == rows_of(geo.geo_latest(feed).select(published.columns))


def test_answers_that_come_back_through_the_feed_stay_behind_published_ones(spark):
    # Made-up answers: the backfilled one came back from the topic with a higher offset.
    feed = spark.createDataFrame([(1, '{"ip": "a", "success": true, "country": "X"}'),
                                  (2, '{"ip": "a", "success": true, "country": "Y", "answered_by": "backfill"}'),
                                  (3, '{"ip": "b", "success": true, "answered_by": "backfill"}')],
                                 "feed_offset long, value string")
    feed = feed.withColumn("kafka_ts", F.current_timestamp()).withColumn("msg_key", F.lit(None).cast("string"))
    latest = geo.latest_answers(geo.changelog_answers(feed)).collect()
    assert {(r.ip, r.country, r.source) for r in latest} == {("a", "X", "feed"), ("b", None, "backfill")}
