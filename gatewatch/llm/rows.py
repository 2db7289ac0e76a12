"""Deciding about rows by a short key, without carrying their texts along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["row_key", "row_key2"]


def row_key(docs: DataFrame) -> list[Column]:
    """Two hashes over all columns (maps aside) that only equal rows share."""
    columns = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    nulls = F.array(*(c.isNull() for c in columns))  # hashes pass over nulls
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(name) for seed, name in enumerate(KEY)]


def take_rows(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in ``taken``, each as often as its ``copies`` say.

    ``taken`` has a row per key; equal rows of ``docs`` count as one. The texts
    are shuffled once, whatever the size of either side.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    return (docs.select(*row_key(docs), doc).join(taken.select(*KEY, "copies").hint("merge"), KEY).dropDuplicates(KEY)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))
