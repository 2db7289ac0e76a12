"""Removing lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """What makes lines the same: blanks cut off at both ends, A-Z lower-cased."""
    return F.transform(_lines(F.translate(text, UPPER, LOWER)), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(docs: DataFrame, documents: int = 10, least: int = 1,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every line found in at least ``documents`` documents.

    Lines are compared by ``line_keys``; keys of fewer than ``least`` code
    points never count. Returns the input's columns with ``text`` reduced to
    the lines that stay, plus a struct ``line_counts`` (``n_lines`` before,
    ``n_dropped``). A text without lines to drop stays as it is; a null text
    counts as one empty line and stays null. Each row is a document, repeated
    rows too.

    Only hashes of lines are shuffled to count them. The positions to drop
    then meet their document again by its id and a hash of its text.
    """
    row = F.md5(F.concat_ws("\n", F.col(id).cast("string"), F.col(text)))
    hashes = F.transform(line_keys(F.col(text)), lambda key: F.when(
        F.char_length(key) >= least, F.unhex(F.md5(key))))
    hashed = stored(docs.select(row.alias("row"), hashes.alias("lines")), "hashed_lines")
    shared = stored(hashed.select(F.explode(F.array_distinct("lines")).alias("line"))
                    .where(F.col("line").isNotNull()).groupBy("line").count()
                    .where(F.col("count") >= documents).select("line"), "shared_lines")
    found = hashed.select("row", F.posexplode("lines").alias("pos", "line")).where(F.col("line").isNotNull())
    drops = stored(found.join(shared, "line").groupBy("row").agg(F.collect_set("pos").alias("drops")), "drops")
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    joined = docs.select(row.alias("row"), own).join(drops, "row", "left")
    body, lines = F.col("doc")[text], _lines(F.col("doc")[text])
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("drops", i)), "\n")
    return joined.select(
        *(F.when(F.col("drops").isNull(), body).otherwise(left).alias(c) if c == text else F.col("doc")[c].alias(c)
          for c in docs.columns),
        F.struct(F.size(lines).cast("long").alias("n_lines"),
                 F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped")).alias("line_counts"))
