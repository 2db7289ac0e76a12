"""Result rows as JSON messages for a message topic or files.

Null fields are left out, numbers stay JSON numbers and text is written
exactly, Unicode included. There is no wrapper object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.operators.traffic import LEADERBOARD_COLUMNS


def json_messages(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys`` plus ``message``: the row's non-null columns as one JSON object."""
    keys = keys if keys is not None else ["window_ts", "rank"]
    message = F.to_json(F.struct(*[F.col(c) for c in rows.columns]),
                        {"ignoreNullFields": "true"})
    return rows.select(*keys, message.alias("message"))


def leaderboard_messages(board: DataFrame) -> DataFrame:
    return json_messages(board.select(*LEADERBOARD_COLUMNS))
