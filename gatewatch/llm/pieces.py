"""Texts as pieces of a SentencePiece vocabulary, and back.

Each text is cut into the pieces that the SentencePiece library would choose.
Spaces become part of the pieces, and characters that no piece covers become
one piece per byte, so decoding gives back exactly the text that was encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.llm.batches import keep_batches_small
from gatewatch.llm.lattice import SPACE, Pieces, best_paths, edges, load_pieces

# Words remembered by a task, and words in one lattice.
REMEMBERED = 300_000
AT_ONCE = 20_000
# Stands for a space mark that was in the text itself; no valid text has this code point.
LITERAL = "\ud800"


class Encoder:
    """Encodes texts, remembering the pieces of the words seen last."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        lone = "".join(c for c in "\n\r\t" if not any(c in t for t in pieces.texts))
        self.word = re.compile(f" +[^ {lone}]*|[^ {lone}]+" + (f"|[{lone}]" if lone else ""))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each text's pieces; none for an empty text, null for a null one."""
        cut = [t and self.word.findall(" " + t) for t in texts]
        seen = set().union(*filter(None, cut))
        new = list(seen - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(seen)
        for i in range(0, len(new), AT_ONCE):
            self._learn(new[i:i + AT_ONCE])
        find = self.known.__getitem__
        return [None if words is None else np.frombuffer(b"".join(map(find, words)), np.int32) for words in cut]

    def _learn(self, words: list[str]) -> None:
        marked = [w.replace(SPACE, LITERAL).replace(" ", SPACE) for w in words]
        path, sizes = best_paths(edges(marked, self.pieces), self.pieces)
        ends = np.cumsum(sizes)
        spelled = np.unique(np.searchsorted(ends, np.flatnonzero(path < 0), "right"))
        ids, cuts = path.astype(np.int32).tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))
        for i in spelled:
            own = path[ends[i] - sizes[i]:ends[i]]
            self.known[words[i]] = np.concatenate(
                [[p] if p >= 0 else self._spelled(-1 - p) for p in own]).astype(np.int32).tobytes()

    def _spelled(self, code: int) -> np.ndarray:
        """One piece per byte; a literal space mark is spelled too, and so survives."""
        return self.pieces.bytes[list((SPACE if chr(code) == LITERAL else chr(code)).encode())]


def decode(ids: np.ndarray, texts: list[bytes]) -> str:
    """The text whose pieces have these ids."""
    return b"".join([texts[i] for i in ids])[1:].decode("utf-8", "replace")


def _spellings(pieces: Pieces) -> list[bytes]:
    texts = [t.replace(SPACE, " ").encode() for t in pieces.texts]
    for value, i in enumerate(pieces.bytes):
        texts[i] = bytes([value])
    return texts


def _batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about ``size`` bytes in ``column``, a row at least."""
    for batch in batches:
        part = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(column)]) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def encode_texts(docs: DataFrame, text: str = "text", into: str = "piece_ids", model: str | None = None) -> DataFrame:
    """Add the ids of each text's pieces as an array of ints in column ``into``.

    A column of that name is replaced. A null text has null ids, an empty one
    none. ``model`` is the path of a SentencePiece model, read once by the
    driver; its pieces go to the tasks as a broadcast of fixed size. Documents
    stay in their partitions: nothing is shuffled.
    """
    keep_batches_small()
    table = docs.sparkSession.sparkContext.broadcast(load_pieces(model))
    kept = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value)
        for batch in _batches(batches, text):
            ids = pa.array(encoder.encode(batch.column(text).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode_texts(docs: DataFrame, ids: str = "piece_ids", into: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text that the piece ids in ``ids`` stand for; null ids give null."""
    keep_batches_small()
    texts = docs.sparkSession.sparkContext.broadcast(_spellings(load_pieces(model)))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if x is None else decode(x, texts.value) for x in rows], dtype=object)

    return docs.withColumn(into, run(F.col(ids)))
