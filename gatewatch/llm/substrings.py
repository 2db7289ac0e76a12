"""Removing long passages that occur more than once, byte by byte.

Every suffix is looked at only through its first ``size`` bytes: suffixes that
agree that far begin a repeated window. They are sorted like in a radix sort
that starts at the most significant digit, and a group goes on to the next
digit only if it still has several members:

1. The first digit of a window is the smallest hash among the grams of half
   its length in it. Equal windows have the same one, at the same place. Neighbouring
   windows mostly share it, so they travel together as one stretch.
2. The second digit is the whole stretch. Equal stretches consist of repeated
   windows, and one of them speaks for all from here on.
3. What is left are stretches that share their gram but differ somewhere. Only
   they are taken apart into single windows, and the last digit is the window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.batches import keep_batches_small
from gatewatch.session import stored

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
STRETCH = "doc binary, gram long, stretch long, low int, high int"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)]))


class Hashes:
    """Hashes of any part of a text, from sums over its beginnings."""

    def __init__(self, data: bytes) -> None:
        bits = max(16, len(data).bit_length())
        self.back = _powers(INVERSE, bits)
        terms = BYTES[np.frombuffer(data, np.uint8)] * _powers(BASE, bits)[:len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    whole = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    whole[:len(values)] = values
    blocks = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: bytes, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest gram.

    Returns the gram's hash, the stretch's hash and the first and last window
    start of each run. The stretch's hash also covers where its gram lies.
    """
    gram = size // 2
    if len(data) < size:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes, at = Hashes(data), np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    chosen = (_lowest(ranked, size - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.diff(chosen, prepend=-1))
    high = np.append(low[1:], len(chosen)) - 1
    place = ((chosen[low] - low) << 32 | (high - low)).astype(np.uint64)
    return grams[chosen[low]], hashes.of(low, high + size) ^ _mixed(place), low, high


def _data(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _each_stretch(size: int, columns: list[str]) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch[a:a + 500]
                found = [stretches(_data(t), size) for t in part["text"]]
                gram, stretch, low, high = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"doc": np.repeat(part["doc"].to_numpy(), [len(f[0]) for f in found]),
                                    "gram": gram.view(np.int64), "stretch": stretch.view(np.int64),
                                    "low": low, "high": high})[columns]
    return run


def _each_window(size: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, parts in zip(batch["doc"], batch["text"], batch["parts"]):
                hashes = Hashes(_data(text))
                low, high = (np.array([p[k] for p in parts]) for k in ("low", "high"))
                gram, alone = (np.array([p[k] for p in parts]) for k in ("gram", "alone"))
                own = np.repeat(np.arange(len(parts)), high - low + 1)
                start = np.arange(len(own)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[own]
                yield pd.DataFrame({"doc": doc, "start": start, "alone": alone[own],
                                    "window": (hashes.of(start, start + size) ^ _mixed(gram[own].view(np.uint64))).view(np.int64)})
    return run


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Where windows of ``size`` bytes start that occur more than once.

    ``docs`` has ``doc``, a key made from the document, and ``text``. Returns
    ``doc``, ``low`` and ``high``: all windows that start from ``low`` to
    ``high`` are repeated. Rows with the same key are copies of each other, and
    count as such.
    """
    shared = stored(docs.mapInPandas(_each_stretch(size, ["gram"]), "gram long")
                    .groupBy("gram").count().where("count > 1").select("gram"), "grams")
    left = stored(docs.mapInPandas(_each_stretch(size, ["doc", "gram", "stretch", "low", "high"]), STRETCH)
                  .join(shared, "gram"), "stretches")
    kinds = stored(left.groupBy("gram", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "low", "high")).alias("one")), "kinds")
    copied = left.join(kinds.where("n > 1").select("gram", "stretch"), ["gram", "stretch"]).select("doc", "low", "high")
    unsure = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where(
        "kinds > 1 AND least = 1").select("gram")
    parts = stored(kinds.join(stored(unsure, "grams"), "gram").groupBy("one.doc").agg(F.collect_list(F.struct(
        "one.low", "one.high", "gram", (F.col("n") == 1).alias("alone"))).alias("parts")), "parts")
    windows = stored(docs.join(parts, "doc").mapInPandas(
        _each_window(size), "doc binary, start int, alone boolean, window long"), "windows")
    again = stored(windows.groupBy("window").count().where("count > 1").select("window"), "again")
    single = windows.where("alone").join(again, "window").select("doc", F.col("start").alias("low"), F.col("start").alias("high"))
    return copied.union(single)


def cut(data: bytes, spans: list | None, size: int) -> tuple[bytes, int, int, int]:
    """Remove all bytes of the windows in ``spans``.

    Returns what is left, the bytes before, the bytes removed and the number
    of gaps.
    """
    if spans is None or not len(spans):
        return data, len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, [s["low"] for s in spans], 1)
    np.add.at(change, [s["high"] + size for s in spans], -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept, len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def remove_repeated_passages(docs: DataFrame, size: int = 400, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a window of ``size`` bytes found elsewhere too.

    Texts are taken as UTF-8 bytes and windows don't cross documents; elsewhere
    may be in the same document, and may overlap. All copies go, judged on the
    input. Returns one row per document: its id, ``kept`` (the bytes left,
    joined), ``n_bytes`` before, ``n_removed`` and ``n_spans`` (unbroken runs
    removed). A null text counts as empty. ``size`` must be even.
    """
    keep_batches_small()
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"),
                       F.unhex(F.md5(F.concat_ws("\n", F.col(id).cast("string"), F.col(text)))).alias("doc"))
    spans = stored(repeated_windows(docs.select("doc", "text"), size).groupBy("doc")
                   .agg(F.collect_set(F.struct("low", "high")).alias("spans")), "spans")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [cut(_data(t), s, size) for t, s in zip(batch["text"], batch["spans"])]
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(parts, columns=["kept", "n_bytes", "n_removed", "n_spans"])], axis=1)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(spans, "doc", "left").select("id", "text", "spans").mapInPandas(
        run, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id)
