"""Near-duplicate vectors by product quantisation.

Vectors are brought to length 1 and dealt into coarse lists, each around a
centroid. What a vector differs from its centroid is cut into parts, and each
part is coded as the nearest entry of a small codebook. A vector looks for
partners in its own list and in every list that might hold one. There its
distance to what each code stands for is taken, and those that are near enough,
allowing for what the coding lost, are compared exactly.

Vectors travel in large blocks, each holding a share of every list. So a vector
is copied once per block of its label, however many lists it looks through.

Both filters are bounds, so no link is lost. The centroids and codebooks are
fitted on a sample and only decide how much there is to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.operators.components import connected_components
from gatewatch.session import stored

PART = 8           # components per part
CODES = 256        # codebook entries per part
LIST = 4096        # vectors for which there is a list
MOST_LISTS = 256
SAMPLE = 32        # vectors per list to fit on, and at least 8 for each code
BLOCK = 1 << 15    # most vectors on each side of a comparison
LEAST_BLOCK = 1024
BLOCK_BYTES = 1 << 24
PRODUCTS = 1 << 20  # of rough comparisons at once
PAIRS = 1 << 15
ROUNDING = 1e-4


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _centroids(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Up to ``count`` centroids of the rows by Lloyd's method."""
    centroids = np.unique(rows, axis=0)
    centroids = centroids[np.random.default_rng(0).permutation(len(centroids))[:count]]
    for _ in range(rounds):
        near = np.concatenate([_squares(rows[i:i + LIST], centroids).argmin(1) for i in range(0, len(rows), LIST)])
        order = np.argsort(near, kind="stable")
        used, starts = np.unique(near[order], return_index=True)
        centroids[used] = np.add.reduceat(rows[order], starts) / np.diff([*starts, len(rows)])[:, None]
    return centroids


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of length 1, filled up with zeros to ``width`` components."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    out /= np.abs(out).max(1, keepdims=True)  # else squares of extreme components overflow or vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


@dataclass(frozen=True)
class Quantiser:
    lists: np.ndarray        # a centroid per coarse list
    books: list[np.ndarray]  # a codebook per part

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Quantiser:
        centroids = _centroids(units, lists)
        rest = units - centroids[_squares(units, centroids).argmin(1)]
        return cls(centroids, [_centroids(part, CODES) for part in cls._parts(rest)])

    @staticmethod
    def _parts(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, i:i + PART] for i in range(0, rows.shape[1], PART)]

    def home(self, units: np.ndarray) -> np.ndarray:
        """Each vector's own list."""
        return _squares(units, self.lists).argmin(1)

    def near_lists(self, units: np.ndarray, radius: float) -> np.ndarray:
        """Whether each list might hold a vector within ``radius`` of each one given.

        A vector belongs to the list of its nearest centroid. Those of another
        list lie beyond the plane halfway between the two centroids, so the
        distance to that plane is a lower bound.
        """
        squares = _squares(units, self.lists)
        home = squares.argmin(1)
        apart = np.sqrt(_squares(self.lists[home], self.lists))
        return squares - squares.min(1, keepdims=True) <= 2 * radius * apart + ROUNDING

    def encode(self, units: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each vector, and its distance to what they stand for."""
        parts = [_squares(part, book) for part, book in zip(self._parts(units - self.lists[home]), self.books)]
        codes = np.stack([part.argmin(1) for part in parts], axis=1).astype(np.uint8)
        return codes, np.sqrt(sum(part.min(1) for part in parts))

    def decode(self, codes: np.ndarray, home: np.ndarray) -> np.ndarray:
        """What the codes stand for."""
        rest = np.concatenate([book[codes[:, n]] for n, book in enumerate(self.books)], axis=1)
        return self.lists[home] + rest


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups that the links a-b connect; ``root`` is each node's smallest fellow."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def links_between(asked: pd.DataFrame, held: pd.DataFrame, quantiser: Quantiser, cosine: float,
                  both_ways: bool) -> pd.DataFrame:
    """Links between the vectors ``asked`` and those ``held``.

    Returns a row per linked vector: how many it is linked to, copies included,
    and the smallest one that these links reach. Held vectors have their links
    counted too if they are compared ``both_ways``, and not if they are the
    asked ones themselves.
    """
    radius = np.sqrt(2 - 2 * cosine)
    held = held.sort_values("list", kind="stable")
    questions, units, codes = _matrix(asked["unit"], float), _matrix(held["unit"], float), _matrix(held["codes"], np.uint8)
    near = np.concatenate([quantiser.near_lists(questions[i:i + LIST], radius) for i in range(0, len(questions), LIST)])
    coded = quantiser.decode(codes, held["list"].to_numpy())
    # Within reach of a vector of length 1 is what has at least this product with it.
    reach = radius + ROUNDING + held["lost"].to_numpy()
    least = ((1 + (coded * coded).sum(1) - reach * reach) / 2 - ROUNDING / 10).astype(np.float32)
    rough, coded = questions.astype(np.float32), coded.astype(np.float32)
    nodes, places = np.unique(np.concatenate([asked["class"], held["class"]]), return_inverse=True)
    left, right = places[:len(asked)], places[len(asked):]
    asking, copies = asked["copies"].to_numpy(), held["copies"].to_numpy()
    root, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
    lists, starts = np.unique(held["list"], return_index=True)
    for home, first, end in zip(lists, starts, [*starts[1:], len(held)]):
        searching, step = np.flatnonzero(near[:, home]), max(1, PRODUCTS // (end - first))
        for some in (searching[i:i + step] for i in range(0, len(searching), step)):
            a, b = np.nonzero(rough[some] @ coded[first:end].T >= least[first:end])
            for part in (slice(i, i + PAIRS) for i in range(0, len(a), PAIRS)):
                i, j = some[a[part]], b[part] + first
                linked = (np.einsum("ij,ij->i", questions[i], units[j]) >= cosine) & (left[i] != right[j])
                i, j = i[linked], j[linked]
                np.add.at(links, left[i], copies[j])
                if both_ways:
                    np.add.at(links, right[j], asking[i])
                root = merge_groups(root, left[i], right[j])
    some = (links > 0) | (root != np.arange(len(nodes)))
    return pd.DataFrame({"class": nodes[some], "links": links[some], "root": nodes[root[some]]})


def _comparable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(classes: DataFrame, count: int, width: int, lists: int | None) -> tuple[DataFrame, Quantiser]:
    """Fit a quantiser and give each vector its list and codes."""
    lists = lists or min(MOST_LISTS, count // LIST + 1)
    step = max(1, count // max(SAMPLE * lists, 8 * CODES))
    sample = classes.where(F.pmod("key", F.lit(step)) == 0).select("vector").toPandas()["vector"]
    quantiser = Quantiser.fit(_units(sample, width), lists) if len(sample) else Quantiser(
        np.zeros((1, width or 1)), [np.zeros((1, PART))] * -(-(width or 1) // PART))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch[start:start + 1000]
                units = _units(rows["vector"], width)
                home = quantiser.home(units)
                codes, lost = quantiser.encode(units, home)
                yield rows.drop(columns="vector").assign(
                    list=home, codes=[c.tobytes() for c in codes], lost=lost, unit=[u.tobytes() for u in units])

    kept = classes.select("class", "label", "size", "copies", "vector")
    label = kept.schema["label"].dataType.simpleString()
    return stored(kept.mapInPandas(
        place, f"class long, label {label}, size int, copies long, list int, codes binary, lost double, unit binary"),
                  "placed"), quantiser


def linked_vectors(classes: DataFrame, cosine: float, lists: int | None = None) -> DataFrame:
    """Links between different vectors with the same ``label`` and ``size``.

    The vectors of each label are cut into blocks, and every two blocks meet in
    a group of their own, once. So a group's memory is bounded, also where a
    third of all vectors are nearly the same, and it returns a row per vector,
    not one per link. Blocks grow with the table up to that bound, so until
    then the number of copies of a vector doesn't.
    """
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    placed, quantiser = _placed(classes, count, width, lists)
    most = min(BLOCK, max(LEAST_BLOCK, count // 16), max(1, BLOCK_BYTES // (8 * (width or 1))))
    cell = ["label", "size"]
    cells = stored(placed.groupBy(cell).agg(F.ceil(F.count("*") / most).alias("blocks")), "cells")
    meetings = cells.agg(F.sum(F.col("blocks") * (F.col("blocks") + 1) / 2)).first()[0] or 0
    group = [*cell, "one", "other"]
    # As many tasks as there is to compare, not as there are bytes.
    dealt = (placed.join(cells, cell).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
             .select(*group, "block", "class", "copies", "list", "codes", "lost", "unit")
             .repartition(int(min(2 * meetings + 1, 4096)), *group))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows["one"].iloc[0], rows["other"].iloc[0]
        asked, held = rows[rows["block"] == one], rows[rows["block"] == other]
        if len(asked) and len(held):
            return links_between(asked, held, quantiser, cosine, both_ways=one != other)
        return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("class", "links", "root")})

    return dealt.groupBy(group).applyInPandas(meet, "class long, links long, root long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, id: str = "vec_id", vector: str = "embedding",
                    label: str = "label", lists: int | None = None) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and the same number of components are linked when
    their cosine is at least ``cosine``, which must be above 0. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id that links reach, the vector's own included (null ids are passed over),
    and ``kept`` marks the vector with that id. Vectors without a label, null
    or zero ones and those with null or non-finite components have no links.
    Repeated rows are vectors of their own, linked to each other.

    Equal vectors are compared once and then counted. The number of coarse
    ``lists`` changes the speed, not the result; by default there is one for
    every ``LIST`` vectors, up to ``MOST_LISTS``. More of them pay off where
    vectors lie in tight clusters.
    """
    body, group = F.col(vector), F.col(label)
    able = _comparable(body) & group.isNotNull()
    keys = [F.when(able, F.xxhash64(group, body)).alias("key"), F.when(able, F.xxhash64(body, group)).alias("key2")]
    rows = stored(vectors.select(F.col(id).alias("id"), *keys), "rows")
    classes = stored(vectors.where(able).select(F.col(id).alias("id"), group.alias("label"), body.alias("vector"), *keys)
                     .groupBy("key", "key2").agg(F.min("id").alias("first"), F.count("*").alias("copies"),
                                                 F.first("label").alias("label"), F.first("vector").alias("vector"))
                     .withColumn("class", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "classes")
    found = stored(linked_vectors(classes, cosine, lists), "found")
    groups = connected_components(found, "class", "root")
    labelled = stored(classes.select("key", "key2", "first", "copies", "class")
                      .join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
                      .join(groups.withColumnRenamed("node", "class"), "class", "left")
                      .withColumn("component", F.coalesce("component", "class")), "labelled")
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = stored(labelled.join(smallest, "component").select(
        "key", "key2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "answers")
    return rows.join(answers, ["key", "key2"], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(False)))
