"""Clustering vectors around centroids, in whole numbers.

Components are scaled and rounded down once. From then on everything is
integer arithmetic, so a result doesn't depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.search import whole_weights
from gatewatch.session import stored

LARGEST = 1 << 26  # squared distances over 500 components still fit a long


def squared_distance(vector: Column, centroid: Column) -> Column:
    return F.aggregate(F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"),
                       lambda total, square: total + square)


def _literal(numbers: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and ``cluster`` of the nearest centroid, ties to the smaller number."""
    return F.array_min(F.array(*(
        F.struct(squared_distance(vector, _literal(centroid)).alias("distance"), F.lit(number).alias("cluster"))
        for number, centroid in enumerate(centroids))))


def _moved(vectors: DataFrame, centroids: list[list[int]], size: int) -> list[list[int]]:
    """Each centroid's mean over its vectors, rounded down; one without vectors stays."""
    sums = (vectors.select(nearest(F.col("weights"), centroids)["cluster"].alias("cluster"), "weights")
            .groupBy("cluster").agg(F.count("*"), *(F.sum(F.get("weights", F.lit(i))) for i in range(size))).collect())
    means = {cluster: [total // count for total in totals] for cluster, count, *totals in sums}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
            id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector of ``size`` components to one of ``clusters`` centroids.

    Components are taken times ``scale``, rounded down; those beyond
    ``LARGEST`` count as that. Vectors that are null, of another size or hold
    a null or non-finite component are left out. The centroids start as the
    vectors whose ids have the smallest hashes with the ``seed``, and move
    ``rounds`` times to the mean of their vectors.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all vectors,
    null beyond a long) and ``centroid_sha256``. Repeated rows are vectors of
    their own. With fewer vectors than ``clusters``, each one starts a
    centroid; an empty table gives an empty one.

    The centroids are literals in the plan, so ``clusters`` should stay small.
    Only sums per cluster reach the driver.
    """
    whole = F.transform(whole_weights(F.col(vector), scale),
                        lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    rows = stored(vectors.where(F.size(vector) == size).select(F.col(id).alias("id"), whole.alias("weights"))
                  .where("weights IS NOT NULL"), "vectors")
    hashed = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    centroids = [list(row[0]) for row in rows.orderBy(hashed, "weights").limit(clusters).select("weights").collect()]
    if not centroids:
        centroids = [[0] * size]
    for _ in range(rounds):
        centroids = _moved(rows, centroids, size)
    placed = stored(rows.select("id", nearest(F.col("weights"), centroids).alias("near")).select("id", "near.*"), "placed")
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = F.array(*(F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids))
    inertia = stored(inertia.withColumn("centroid_sha256", F.get(digests, "cluster")), "inertia")
    whole_inertia = inertia.agg(F.when(F.count_if(F.col("cluster_inertia").isNull()) == 0, F.try_sum("cluster_inertia"))).first()[0]
    # One row per cluster, so this side is always small.
    return placed.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", F.lit(whole_inertia).cast("long").alias("inertia"),
        "centroid_sha256")
