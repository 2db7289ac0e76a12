"""Clusters and near-duplicates of small made-up vectors against plain loops."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from gatewatch.llm import clusters, quantised

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, size int"


def made_up_vectors(size: int) -> list[tuple]:
    """Invented vectors: random ones, chains of near copies, equal ones, and all kinds of unusable ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, size))
    chain = base[0] + np.cumsum(rng.normal(size=(30, size)) * 0.12, axis=0)
    vectors = [*base, *chain, *[base[1]] * 12, *(base[2] + rng.normal(size=(40, size)) * 0.2), base[3] * 1000]
    rows = [(1000 - i, [float(x) for x in np.float32(v)], i % 2 if i < 60 else 0, "x", i) for i, v in enumerate(vectors)]
    zero, whole = [0.0] * size, rows[5][1]
    odd = [None, [], zero, [None, *whole[1:]], [math.nan, *whole[1:]], [math.inf, *whole[1:]], whole[1:], whole * 2]
    return rows + rows[:2] + [(2000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(3000, whole, None, None, 1)]


def plain_links(rows: list[tuple], cosine: float) -> Counter:
    fine = [i for i, r in enumerate(rows) if r[1] and r[2] is not None and any(r[1])
            and all(x is not None and math.isfinite(x) for x in r[1])]
    near, reach = {i: [] for i in range(len(rows))}, list(range(len(rows)))
    for i in fine:
        for j in fine:
            if i != j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1]), np.array(rows[j][1])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                    near[i].append(j)
    best = [r[0] for r in rows]
    while best != (after := [min([best[i], *(best[j] for j in near[i])]) for i in reach]):
        best = after
    return Counter((r[0], len(near[i]), best[i], r[0] == best[i]) for i, r in enumerate(rows))


@pytest.mark.parametrize("size,cosine,lists", [(64, 0.93, None), (6, 0.8, 12)])
def test_near_duplicate_vectors_equal_all_comparisons(spark, size, cosine, lists):
    rows = made_up_vectors(size)
    got = quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), cosine=cosine, lists=lists)
    want = plain_links(rows, cosine)
    assert len({c for _, n, c, _ in want if n}) > 2
    assert Counter(map(tuple, got.collect())) == want


def test_links_survive_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(quantised, "BLOCK", 16)
    rows = made_up_vectors(16)
    got = quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA), cosine=0.9, lists=3)
    assert Counter(map(tuple, got.collect())) == plain_links(rows, 0.9)


def test_vectors_are_not_copied_for_every_list(spark, monkeypatch):
    monkeypatch.setattr(quantised, "LEAST_BLOCK", 64)
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    classes = spark.createDataFrame([(i, i, 1, 8, 1, [float(x) for x in v]) for i, v in enumerate(vectors)],
                                    "class long, key long, label int, size int, copies long, vector array<double>")
    rows = []
    meet = type(classes).repartition
    monkeypatch.setattr(type(classes), "repartition", lambda df, *by: rows.append(df.count()) or meet(df, *by))
    quantised.linked_vectors(classes, 0.5, lists=100).collect()
    assert rows and max(rows) <= 20 * len(vectors)


def test_every_vector_of_a_large_batch_is_compared(spark):
    vectors = np.random.default_rng(2).normal(size=(2500, 24))
    rows = [(i + 5000 * far, [float(x) for x in v * (1 + far)], 1, None, None) for i, v in enumerate(vectors) for far in (0, 1)]
    got = quantised.near_duplicates(spark.createDataFrame(rows, SCHEMA).coalesce(1), cosine=0.999).collect()
    assert sorted(map(tuple, got)) == sorted((r[0], 1, r[0] % 5000, r[0] < 5000) for r in rows)


def test_no_vectors_have_no_links(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quantised.near_duplicates(empty).count() == 0
    assert clusters.cluster(empty).count() == 0
    nulls = spark.createDataFrame([(1, None, 1, None, None), (None, None, None, None, None)], SCHEMA)
    assert sorted(map(tuple, quantised.near_duplicates(nulls).collect()), key=str) == [(1, 0, 1, True), (None, 0, None, False)]
    assert clusters.cluster(nulls).count() == 0


def plain_clusters(rows: list[tuple], count: int, rounds: int, size: int) -> Counter:
    kept = [(r[0], [math.floor(x * 1024) for x in r[1]]) for r in rows
            if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    placed = [(i, *near(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, n in placed:
        inertia[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, d, n in placed)


def test_clusters_equal_a_plain_loop(spark):
    rows = made_up_vectors(64)
    got = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=8, rounds=4)
    assert Counter(map(tuple, got.collect())) == plain_clusters(rows, 8, 4, 64)
    few = clusters.cluster(spark.createDataFrame(rows[:3], SCHEMA), clusters=8, rounds=2)
    assert Counter(map(tuple, few.collect())) == plain_clusters(rows[:3], 8, 2, 64)


def test_extreme_components_count_as_the_largest(spark):
    rows = [(i, [x] * 64, 1, None, None) for i, x in enumerate([3e38, -3e38, 0.0])]
    got = clusters.cluster(spark.createDataFrame(rows, SCHEMA), clusters=2, rounds=3).collect()
    assert len(got) == 3 and all(r.distance >= 0 for r in got)
