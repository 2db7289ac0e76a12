"""Jobs that put landed logs right afterwards.

They never rewrite the table they clean. What they take out is listed in a
table of its own, and readers leave the listed messages out (see ``without``).
A stopped job can be run again, and a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gatewatch.operators.lines import LINE_KEY
from gatewatch.operators.logs import MESSAGE_KEY
from gatewatch.operators.repairs import recovered_lines, retried_messages
from gatewatch.session import path_exists, stored


def without(rows: DataFrame, listed: str, key: list[str]) -> DataFrame:
    """``rows`` without the messages in the table at ``listed``, if there is one."""
    if not path_exists(rows.sparkSession, listed):
        return rows
    return rows.join(rows.sparkSession.read.schema(rows.select(*key).schema).parquet(listed), key, "left_anti")


def remove_retries(valid: DataFrame, removed: str) -> DataFrame:
    """Take requests that were sent again out of the logs, and return a row for each.

    Repeats are added to the table at ``removed``, whole, unless they are
    there. ``without(valid, removed, MESSAGE_KEY)`` then gives the clean logs.
    ``valid`` may hold replayed copies of a message.
    """
    repeats = stored(retried_messages(valid), "repeats")
    whole = valid.join(repeats, MESSAGE_KEY, "left_semi").dropDuplicates(MESSAGE_KEY)
    fresh = stored(without(whole, removed, MESSAGE_KEY), "removed")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(removed)
    return repeats


def land_recovered(rejected: DataFrame, landed: str) -> DataFrame:
    """Add the requests found in malformed messages to the table at ``landed``, and return them.

    All requests of a message land together, once.
    ``without(rejected, landed, LINE_KEY)`` gives what is left in quarantine.
    """
    rows = stored(recovered_lines(rejected), "recovered")
    fresh = stored(without(rows, landed, LINE_KEY), "landing")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(landed)
    return rows
