"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is 64 bits long: each bit is the majority among the hashes of
the text's word shingles, so texts that differ little have fingerprints that
differ in few bits. Fingerprints within a small number of bits of each other
are found by meeting in the middle: each one is sent to every value within
half that number of bits, and two that are close enough meet at some value
between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.batches import keep_batches_small
from gatewatch.llm.rows import KEY, row_key, take_rows
from gatewatch.operators.components import connected_components
from gatewatch.session import stored

SEED = 42
BLOCK = 1 << 16
ROWS = 500_000  # for each task that looks for links


def fingerprint(text: str | None, words: int) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 if it has no word."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = sum(np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), BLOCK))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, words: int = 3) -> Column:
    """Fingerprint of each text as a (signed) long.

    Words are runs without ASCII white space, with A-Z lower-cased; shingles
    are ``words`` consecutive words, or all of them if there are fewer. A null
    text counts as an empty one, and a text without words has fingerprint 0.
    """
    keep_batches_small()

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def linked_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Groups of fingerprints that links of at most ``distance`` bits connect.

    ``prints`` has a long column ``fingerprint``. Returns (``fingerprint``,
    ``root``) for each distinct fingerprint that is linked to another one.

    ``distance`` must be even. All fingerprints that meet at one value are
    then within ``distance`` of each other, so linking each one to the
    smallest loses no group, and their number is bounded by the number of
    values around a point, whatever the size of the table.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    once = stored(prints.select("fingerprint").distinct(), "fingerprints")
    # Each one becomes many rows, so the tasks are made for those.
    tasks = 1 + once.count() * len(flips) // ROWS
    meeting = (once.repartition(tasks)
               .select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flip"))
               .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meets_at")))
    links = (meeting.groupBy("meets_at").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"),
                                             F.count("*").alias("n")).where("n > 1"))
    pairs = links.where("n = 2").select("a", "b")
    crowded = stored(links.where("n > 2").select("meets_at", "a"), "crowded")
    more = meeting.join(crowded, "meets_at").select("a", F.col("fingerprint").alias("b")).where("a != b")
    close = pairs.union(more).distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return connected_components(close, "a", "b").toDF("fingerprint", "root")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that links reach,
    the document's own included (null ids are passed over). Repeated rows stay
    repeated, and an empty table gives an empty one.
    """
    prints = stored(docs.select(F.col(id).alias("id"), simhash(F.col(text), words).alias("fingerprint")), "prints")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = linked_fingerprints(prints, distance)
    labelled = stored(firsts.join(linked, "fingerprint", "left")
                      .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"), "labelled")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(labelled.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words: int = 3, distance: int = 2,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, with its columns as they are.

    The one with the smallest id stays (a null id comes last); of repeated
    rows one stays.
    """
    prints = stored(docs.select(F.col(id).alias("id"), simhash(F.col(text), words).alias("fingerprint"), *row_key(docs)),
                    "prints")
    best = F.struct(F.col("id").isNull().alias("none"), "id", *KEY)
    firsts = prints.groupBy("fingerprint").agg(F.min(best).alias("best"))
    kept = (firsts.join(linked_fingerprints(prints, distance), "fingerprint", "left")
            .groupBy(F.coalesce("root", "fingerprint")).agg(F.min("best").alias("best"))
            .select(*(F.col(f"best.{c}") for c in KEY), F.lit(1).alias("copies")))
    return take_rows(docs, stored(kept, "kept"))
