"""Which language a text is in, by the pieces its words are made of.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to cut it into pieces, not only
the best one, and a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.batches import keep_batches_small
from gatewatch.llm.lattice import SPACE, Edges, Pieces, all_paths, edges, load_pieces, log_all_paths, mirrored

LETTERS = re.compile(r"[^\W\d_]+")
# Up to so many letters, products of scaled probabilities stay within a float's range. Longer words take logarithms.
SCALED = 32
TOGETHER = 50_000  # letters of longer words that are looked at together
REMEMBERED = 300_000
AT_ONCE = 20_000
UNDETERMINED = "und"


def letter_runs(text: str | None) -> list[str]:
    """The words of a text in lower case. Signs like ² and ½ are no letters."""
    runs = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


def portions(words: list[str]) -> Iterator[list[str]]:
    """The words in portions that take about the same memory, those over ``SCALED`` letters apart."""
    short = [w for w in words if len(w) <= SCALED]
    yield from (short[i:i + AT_ONCE] for i in range(0, len(short), AT_ONCE))
    some, letters = [], 0
    for word in sorted((w for w in words if len(w) > SCALED), key=len):
        if some and letters + len(word) > TOGETHER:
            yield some
            some, letters = [], 0
        some.append(word)
        letters += len(word)
    if some:
        yield some


@dataclass(frozen=True)
class LanguageModel:
    """Per language a log prior, and per piece and language a probability.

    The last row of ``chances`` is for characters that no piece covers.
    """

    languages: list[str]
    priors: np.ndarray
    chances: np.ndarray
    pieces: Pieces


def _lattice(words: list[str], pieces: Pieces) -> Edges:
    return edges([SPACE + w for w in words], pieces)


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in ``words``, over all ways to cut them.

    Every piece counts as equally likely here. ``counts`` has a row per word
    and a column per language; so has the result, with a row per piece.
    """
    found = _lattice(words, pieces)
    even = np.full((len(found.piece), 1), -np.log(len(pieces.texts)))
    if max(map(len, words), default=0) > SCALED:
        paths = lambda some: log_all_paths(some, even)[:, 0]
    else:
        paths = lambda some: np.log(all_paths(some, np.exp(even))[:, 0])
    before, (back, _) = paths(found), mirrored(found)
    after = paths(back)
    word = np.searchsorted(found.first, found.start, "right") - 1
    rest = after[(found.first + found.last)[word] - found.end]
    share = np.exp(before[found.start] + even[:, 0] + rest - before[found.last][word])
    row = np.where(found.piece >= 0, found.piece, len(pieces.texts))
    return np.stack([np.bincount(row, share * own[word], len(pieces.texts) + 1) for own in counts.T], axis=1)


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                    model: str | None = None) -> LanguageModel:
    """Estimate each language's piece probabilities from all labelled texts.

    Each task counts the words of its texts and turns them into expected
    counts of pieces; Spark adds those up by language and piece. The result
    has at most a row per language and piece of the vocabulary, however many
    texts there are. Rows with a null language are left out.
    """
    keep_batches_small()
    pieces = load_pieces(model)
    table = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, body in zip(batch["lang"], batch["text"]):
                words.setdefault(lang, Counter()).update(letter_runs(body))
                if sum(map(len, words.values())) > REMEMBERED:
                    yield expected(words)
                    words = {}
        yield expected(words)

    def expected(words: dict[str, Counter]) -> pd.DataFrame:
        languages = list(words)
        every = list(set().union(*words.values()))
        total = np.zeros((len(table.value.texts) + 1, len(languages)))
        for part in portions(every):
            counts = np.array([[words[lang][w] for lang in languages] for w in part], float)
            total += expected_pieces(part, counts, table.value)
        piece, lang = np.nonzero(total)
        return pd.DataFrame({"lang": pd.Series([languages[i] for i in lang], dtype=object), "piece": piece, "n": total[piece, lang]})

    labelled = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL")
    sums = (labelled.mapInPandas(count, "lang string, piece int, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    counts = np.zeros((len(pieces.texts) + 1, len(languages)))
    counts[sums["piece"], sums["lang"].map({x: i for i, x in enumerate(languages)})] = sums["n"]
    smooth = counts + 0.1
    return LanguageModel(languages, np.zeros(len(languages)), smooth / smooth.sum(axis=0), pieces)


class Scorer:
    """Scores texts, remembering the words seen last."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, len(model.languages)))
        # All ways to cut a word have the same number of characters. A factor for each keeps rare pieces above zero.
        self.factor = 1 / np.sqrt(model.chances.min(axis=0))

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        words = [letter_runs(t) for t in texts]
        new = list({w for ws in words for w in ws} - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.logs = {}, self.logs[:0]
            new = list({w for ws in words for w in ws})
        for part in portions(new):
            found = _lattice(part, self.model.pieces)
            length, size = found.end - found.start, found.last - found.first
            chances = self.model.chances[found.piece.clip(-1)]
            if max(map(len, part)) > SCALED:
                logs = log_all_paths(found, np.log(chances))[found.last]
            else:
                factors = self.factor ** np.arange(size.max() + 1)[:, None]
                logs = np.log(all_paths(found, chances * factors[length])[found.last]) - size[:, None] * np.log(self.factor)
            self.known.update(zip(part, range(len(self.logs), len(self.logs) + len(part))))
            self.logs = np.concatenate([self.logs, logs])
        known, langs, scores = self.known, [], np.zeros(len(texts))
        for i, own in enumerate(words):
            if not own or not self.model.languages:
                langs.append(UNDETERMINED)
                continue
            total = self.model.priors + self.logs[[known[w] for w in own]].sum(axis=0)
            chance = np.exp(total - total.max())
            langs.append(self.model.languages[total.argmax()])
            scores[i] = 1 / chance.sum()
        return langs, scores


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    keep_batches_small()

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for texts in batches:
            parts = [scorer.score(texts[i:i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.DataFrame({"lang_pred": pd.Series([x for langs, _ in parts for x in langs], dtype=object),
                                "score": np.concatenate([s for _, s in parts]) if parts else []})

    return predict(text)
