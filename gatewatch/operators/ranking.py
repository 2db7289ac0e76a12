"""Ranks in large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import stored


def with_rank(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's position (from 1) in its ``group`` by ``order``.

    Rows are dealt into ranges of that order, so that a group of any size is
    shared between tasks. Each range counts on from the rows before it.
    ``group`` must not be null, and ``order`` must leave no ties.
    """
    ranges = stored(rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("_range", group).count()
              .withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count"))
    own = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    return (ranges.withColumn("_own", own).join(before, ["_range", group])
            .withColumn(name, F.col("_own") + F.col("_before")).drop("_range", "_own", "_before"))
