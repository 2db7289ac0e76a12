"""Exact top-k search by inner product, term at a time.

Every component of a vector is a term with a weight. Candidates are kept in
blocks, each with a posting list per term. A query adds its weighted postings
to an array with one score per candidate of the block, the best of each block
are selected, and the blocks' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.session import stored

CANDIDATES = 4096
QUERIES = 4096


def whole_weights(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Weights with a row per vector, filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of one block, ties to the smaller id."""
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, weights = candidates["vec_id"].to_numpy(), _matrix(candidates["components"])
    postings = [(np.flatnonzero(column), column[column != 0]) for column in weights.T]
    found = []
    for number, query, row in zip(queries["number"], queries["id"], queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for (who, weight), own in zip(postings, row):
            if own:
                scores[who] += own * weight
        others = np.flatnonzero(ids != query)
        scores = scores[others]
        least = np.partition(scores, -k)[-k] if len(scores) > k else np.iinfo(np.int64).min
        above = np.flatnonzero(scores > least)
        kept = np.concatenate([above, np.flatnonzero(scores == least)[:max(k - len(above), 0)]])
        found.append(pd.DataFrame({"number": number, "query_id": query, "vec_id": ids[others[kept]], "score": scores[kept]}))
    return pd.concat(found)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """The ``k`` highest scores of each query among all vectors with another id.

    ``queries`` says which rows are queries. Scores are inner products of
    ``whole_weights``; vectors without them take no part, and a shorter vector
    counts as filled up with zeros. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer rows if there are fewer candidates.
    Repeated candidates are ranked one by one; each query row is answered by
    itself, also if its id is repeated.

    Both sides are dealt into blocks by a hash, and each block of queries
    meets each block of candidates once. The number of blocks follows the
    table, so a task's memory doesn't.
    """
    rows = stored(vectors.select(F.col(id).alias("id"), whole_weights(F.col(vector), scale).alias("weights"),
                                 F.monotonically_increasing_id().alias("number"),
                                 F.coalesce(queries, F.lit(False)).alias("asks")).where("weights IS NOT NULL"), "vectors")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = [max(1, -(-n // most)) for n, most in zip(sizes, (CANDIDATES, QUERIES))]
    deal = F.pmod(F.xxhash64("number"), F.lit(blocks[0])).alias("block")
    deal_queries = F.pmod(F.xxhash64("number"), F.lit(blocks[1])).alias("queries")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    asked = rows.where("asks").select("number", "id", "weights", deal_queries, every[0].alias("block"))
    held = rows.select(F.col("id").alias("vec_id"), F.col("weights").alias("components"), deal, every[1].alias("queries"))

    # One task per meeting: the work is in the scores, not in the bytes that Spark would merge tasks by.
    asked, held = (side.repartition(blocks[0] * blocks[1], "queries", "block") for side in (asked, held))

    def meet(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(own, others, k) if len(own) and len(others) else pd.DataFrame(
            {c: pd.Series(dtype="int64") for c in ("number", "query_id", "vec_id", "score")})

    best = asked.groupBy("queries", "block").cogroup(held.groupBy("queries", "block")).applyInPandas(
        meet, "number long, query_id long, vec_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
