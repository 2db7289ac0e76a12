"""All ways to cut words into pieces of a fixed vocabulary.

The words of a batch form one relation: their substrings of bounded length
are joined to the table of pieces, and every match is an edge from the place
where the piece starts to the place where it ends. A fold over the places of
all words at once then finds the best path through each word, or the total
over all its paths.

In a vocabulary made by merging pairs, a text's pieces are those that merging
the best pair first would give. That can be told from neighbours alone: two
pieces may follow each other if no merge across their border would have come
before the merges that made them. The fold keeps to such neighbours, and its
paths are then the ones that the SentencePiece library gives.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import sentencepiece

SPACE = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """The vocabulary: texts, scores, and the sorted keys to join on.

    ``keys`` has, for each length, the keys of all beginnings of pieces, and
    the id of the piece that each one is, or -1.

    ``left`` and ``right`` are the two pieces last merged into each piece (-1
    for a single character), ``made`` tells in which order, and ``pairs`` has
    the sorted keys of all pairs that can be merged and when they would be.
    """

    texts: list[str]
    scores: np.ndarray
    keys: dict[int, tuple[np.ndarray, np.ndarray]]
    bytes: np.ndarray
    unknown: float
    left: np.ndarray
    right: np.ndarray
    made: np.ndarray
    pairs: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Edges:
    """Edges between places; word ``w`` has the places ``first[w]`` to ``last[w]``.

    ``piece`` is an id, or -1 - c for a character c that no piece covers.
    Edges are ordered by how far into its word each one ends, then by where.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    last: np.ndarray


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece model; by default piece_bpe_32k.model in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    texts, scores = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    own = {texts[i]: i for i in ids if not special[i]}
    if any(SPACE in t.lstrip(SPACE) for t in own):
        raise ValueError("a piece has a space after other characters")
    left, right, made = (np.full(len(texts) + 1, -1) for _ in range(3))
    pairs = {own[t[:n]] * len(texts) + own[t[n:]]: -scores[i] for t, i in own.items()
             for n in range(1, len(t)) if t[:n] in own and t[n:] in own}
    for text, i in own.items():
        if len(text) > 1:
            left[i], right[i], made[i] = *_last_merge(text, own, scores), -scores[i]
    usable = {t: i for t, i in own.items() if len(t) == 1 or left[i] >= 0}
    begins = {t[:n]: -1 for t in usable for n in range(1, len(t))} | usable
    keys = {}
    for n in range(1, max(map(len, begins)) + 1):
        group = [t for t in begins if len(t) == n]
        codes = _codes("".join(group)).reshape(-1, n)
        key = np.zeros(len(group), np.uint64)
        for k in range(n):
            key = _longer(key, codes[:, k])
        order = np.argsort(key)
        keys[n] = key[order], np.array([begins[t] for t in group])[order]
    return Pieces(texts, scores, keys, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]),
                  min(scores[~np.array(special)]) - 10, left, right, made,
                  (np.array(sorted(pairs)), np.array([pairs[k] for k in sorted(pairs)])))


def _last_merge(text: str, own: dict[str, int], scores: np.ndarray) -> tuple[int, int]:
    """The two pieces that a piece is merged from in the end; -1 if merging ends elsewhere."""
    parts = list(text)
    while len(parts) > 2:
        found = [(-scores[own[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in own]
        if not found:
            return -1, -1
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return own.get(parts[0], -1), own.get(parts[1], -1)


def may_follow(first: np.ndarray, second: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Whether merging leaves a border between two pieces.

    Compares the pieces that once ended and began at the border. A pair of
    them is merged if it can be while both are there. Of equally good merges
    the one further left comes first. Characters without a piece (ids below
    0) are never merged.
    """
    fine, at, x, until = np.ones(len(first), bool), np.arange(len(first)), first, np.full(len(first), np.inf)
    keys, when = pieces.pairs
    while len(at := at[on := (x >= 0) & fine[at]]):
        x, until = x[on], until[on]
        rows, y, end = np.arange(len(at)), second[at], np.full(len(at), np.inf)
        while len(rows := rows[on := y >= 0]):
            y, end = y[on], end[on]
            key = x[rows] * len(pieces.texts) + y
            slot = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            merged = np.where(keys[slot] == key, np.maximum(when[slot], np.maximum(pieces.made[x[rows]], pieces.made[y])), np.inf)
            fine[at[rows[(merged < until[rows]) & (merged <= end) & (merged < np.inf)]]] = False
            y, end = pieces.left[y], pieces.made[y]
        x, until = pieces.right[x], pieces.made[x]
    return fine


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _longer(key: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The key of a substring that is one character longer."""
    key = (key ^ (code + np.uint64(1))) * FACTOR
    return key ^ (key >> np.uint64(29))


def edges(words: list[str], pieces: Pieces) -> Edges:
    """Join the substrings of every word to the pieces.

    A substring grows by one character as long as some piece begins with it.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = _codes("".join(words))
    word = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    stop, begin = ends[word], (ends - sizes)[word]
    alive, key, covered = np.arange(len(codes)), np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool)
    start, length, piece = [], [], []
    for n, (known, ids) in pieces.keys.items():
        inside = alive + n <= stop[alive]
        alive = alive[inside]
        key = _longer(key[inside], codes[alive + n - 1])
        slot = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = known[slot] == key
        alive, key, found = alive[hit], key[hit], ids[slot[hit]]
        whole = found >= 0
        start.append(alive[whole])
        length.append(np.full(len(start[-1]), n))
        piece.append(found[whole])
        if n == 1:
            covered[start[-1]] = True
    bare = np.flatnonzero(~covered)
    start.append(bare)
    length.append(np.ones(len(bare), np.int64))
    piece.append(-1 - codes[bare].astype(np.int64))
    start, length, piece = map(np.concatenate, (start, length, piece))
    depth = start + length - begin[start]
    order = np.argsort(depth * (len(codes) + 1) + start + length, kind="stable")
    start, length, piece, depth = start[order], length[order], piece[order], depth[order]
    shift = word[start]
    first = ends - sizes + np.arange(len(words))
    return Edges(start + shift, start + length + shift, piece, depth, first, first + sizes)


def _steps(depth: np.ndarray, end: np.ndarray):
    """For each depth: its edges and where each run of edges with one end begins."""
    cuts = np.flatnonzero(np.diff(depth, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(depth))):
        yield a, b, np.flatnonzero(np.diff(end[a:b], prepend=-1))


def best_paths(found: Edges, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of the best path through each word.

    Returns all words' pieces one after the other and how many each word has.
    The best path has the highest sum of scores among those whose neighbours
    may follow each other.
    """
    score = np.where(found.piece >= 0, pieces.scores[np.maximum(found.piece, 0)], pieces.unknown)
    places = found.last[-1] + 1 if len(found.last) else 0
    best, back = np.zeros(places), np.full(places, -1)
    for a, b, heads in _steps(found.depth, found.end):
        before = back[found.start[a:b]]
        pair = np.stack([np.where(before >= 0, found.piece[before], -1), found.piece[a:b]])
        total = np.where(may_follow(*pair, pieces), best[found.start[a:b]] + score[a:b], -np.inf)
        top = np.maximum.reduceat(total, heads)
        runs = np.diff(heads, append=b - a)
        rank = np.where(total == np.repeat(top, runs), found.start[a:b], np.iinfo(np.int64).max)
        low = np.minimum.reduceat(rank, heads)
        chosen = np.flatnonzero(rank == np.repeat(low, runs))
        best[found.end[a:b][heads]], back[found.end[a:b][heads]] = top, a + chosen
    place, word, taken, owner = found.last.copy(), np.arange(len(found.last)), [], []
    while len(place := place[going := place > found.first[word]]):
        word = word[going]
        edge = back[place]
        taken.append(found.piece[edge])
        owner.append(word)
        place = found.start[edge]
    if not taken:
        return np.zeros(0, np.int64), np.zeros(len(found.last), np.int64)
    taken, owner = np.concatenate(taken)[::-1], np.concatenate(owner)[::-1]
    return taken[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(found.last))


def all_paths(found: Edges, weights: np.ndarray) -> np.ndarray:
    """Sum over all paths to each place of the product of their edges' weights.

    ``weights`` has a row per edge and a column per model.
    """
    total = np.zeros((found.last[-1] + 1 if len(found.last) else 0, weights.shape[1]))
    total[found.first] = 1
    for a, b, heads in _steps(found.depth, found.end):
        total[found.end[a:b][heads]] = np.add.reduceat(total[found.start[a:b]] * weights[a:b], heads, axis=0)
    return total


def log_all_paths(found: Edges, logs: np.ndarray) -> np.ndarray:
    """``all_paths`` in logarithms, for words so long that products would vanish."""
    total = np.full((found.last[-1] + 1 if len(found.last) else 0, logs.shape[1]), -np.inf)
    total[found.first] = 0
    for a, b, heads in _steps(found.depth, found.end):
        total[found.end[a:b][heads]] = np.logaddexp.reduceat(total[found.start[a:b]] + logs[a:b], heads, axis=0)
    return total


def mirrored(found: Edges) -> tuple[Edges, np.ndarray]:
    """The same edges read from the words' ends, and their former order."""
    word = np.searchsorted(found.first, found.start, "right") - 1
    flip = (found.first + found.last)[word]
    start, end = flip - found.end, flip - found.start
    depth = end - found.first[word]
    order = np.lexsort((end, depth))
    return Edges(start[order], end[order], found.piece[order], depth[order], found.first, found.last), order
