"""Looking up addresses that the geolocation changelog has no answer for.

The answers go back into the changelog, so the next job finds them there. They
are kept in an append-only table beside the published changelog, keyed by
address and marked as backfilled. A published answer wins over a backfilled
one whenever it comes, so the backfill never hides one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.operators import geo
from gatewatch.session import path_exists, stored
from gatewatch.sources.sinks import publish_messages

CHANGELOG_COLUMNS = ["feed_offset", "kafka_ts", "msg_key", "value"]


def whole_changelog(feed: DataFrame, appended: str) -> DataFrame:
    """The published changelog and the answers appended at ``appended``, if there are any."""
    feed = feed.select(*CHANGELOG_COLUMNS)
    if not path_exists(feed.sparkSession, appended):
        return feed
    return feed.unionByName(feed.sparkSession.read.schema(feed.schema).parquet(appended))


def append_missing_answers(valid: DataFrame, feed: DataFrame, provider: DataFrame, appended: str,
                           brokers: str | None = None, topic: str | None = None) -> DataFrame:
    """Resolve log addresses that ``feed`` has no answer for, and append what was found.

    Returns the outcome of every such address (see ``geo.backfill_outcomes``).
    Addresses appended earlier aren't appended again, so the job can be run
    again at any time, also after it was stopped halfway. Appended messages
    have no offset.

    With ``brokers``, the answers also go to ``topic``. They are sent before
    they are recorded: a stop in between may send an answer twice, which
    changes nothing, but loses none.
    """
    resolved = stored(geo.resolve_missing(valid, geo.geo_latest(feed), provider), "resolved")
    messages = geo.backfill_messages(resolved)
    if path_exists(valid.sparkSession, appended):
        known = valid.sparkSession.read.schema("msg_key string").parquet(appended)
        messages = messages.join(known, "msg_key", "left_anti")
    messages = stored(messages.select(F.lit(None).cast("bigint").alias("feed_offset"),
                                      F.current_timestamp().alias("kafka_ts"), "msg_key", "value"), "answers")
    if brokers:
        publish_messages(messages.withColumnRenamed("value", "message"), brokers, topic, key="msg_key")
    messages.write.mode("append").parquet(appended)
    return geo.backfill_outcomes(resolved)


def refresh_dimension(feed: DataFrame, appended: str, dimension: str) -> DataFrame:
    """Rebuild the table of current answers at ``dimension`` from the whole changelog.

    One row per address, with the ``source`` of its answer.
    """
    answers = geo.changelog_answers(whole_changelog(feed, appended))
    latest = geo.latest_answers(answers).select(*geo.ANSWER_COLUMNS, "source")
    latest.write.mode("overwrite").parquet(dimension)
    return feed.sparkSession.read.schema(latest.schema).parquet(dimension)
