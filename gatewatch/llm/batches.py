"""How texts travel between Spark and its Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 500
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_batches_small() -> None:
    """Limit the session's Arrow batches to ``ROWS`` rows, unless they are smaller.

    Rows with whole texts are long. Spark's usual 10,000 of them are held by
    the executor and by its Python worker at once, several times over.
    """
    conf = SparkSession.active().conf
    if not 0 < int(conf.get(SETTING)) <= ROWS:
        conf.set(SETTING, ROWS)
