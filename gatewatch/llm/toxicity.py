"""Toxic texts, by weak supervision.

Many simple voters each look for one word, one way that words begin or one way
of writing. A generative model of their votes estimates how reliable each one
is and which ones repeat each other. Its verdicts on the training texts then
train a linear classifier, which scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gatewatch.llm.batches import keep_batches_small
from gatewatch.session import stored

WORD = re.compile(r"\w+")
MARKS = re.compile(r"[^\w\s]{2,}")
STEMS = (4, 5)
# Labelled texts of each kind to learn from, voters, and the fewest toxic texts behind a voter.
SAMPLE = 4000
VOTERS = 200
SUPPORT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per voter; a voter is one of a text's ``traits``."""

    weights: dict[str, float]
    bias: float


def traits(text: str | None) -> set[str]:
    """The words of a text in lower case, how they begin, and how it is written.

    ``word*`` is a beginning. Runs of punctuation are traits of their own, and
    so is ``A`` when more than a third of the words are in capitals.
    """
    text = text or ""
    words = set(WORD.findall(text))
    loud = {"A"} if 3 * sum(map(str.isupper, words)) > len(words) else set()
    words = {w.lower() for w in words}
    return words.union(loud, MARKS.findall(text), *({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@F.pandas_udf(ArrayType(StringType()))
def _traits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(lambda text: sorted(traits(text)))


def find_voters(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Traits that are far more frequent in toxic than in clean texts, strongest first.

    ``sample`` has ``toxic`` (1 or 0) and ``traits`` per text; ``toxic`` and
    ``clean`` count the texts of each kind.
    """
    often, slips = F.col("often"), F.col("slips")
    lift = F.log((often + 0.5) / (toxic + 1)) - F.log((slips + 0.5) / (clean + 1))
    strongest = (sample.select("toxic", F.explode("traits").alias("trait"))
                 .groupBy("trait").agg(F.count_if(F.col("toxic") == 1).alias("often"),
                                       F.count_if(F.col("toxic") == 0).alias("slips"))
                 .where((often >= SUPPORT) & (lift > 2))
                 .orderBy(F.desc(lift * F.sqrt(often)), "trait").limit(VOTERS))
    return [r["trait"] for r in strongest.collect()]


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, judging by its voters.

    ``votes`` has a row per text and a column per voter, 1 where it sees its
    trait. Expectation maximisation estimates how often each voter votes on
    toxic and on clean texts; the labels (``toxic``) only give a first guess,
    which keeps half the weight. Voters that still agree once the verdict is
    known share their weight, so that a word and its beginning don't count
    twice.
    """
    prior = toxic.mean()
    first = [(x @ votes + 0.05) / (x.sum() + 0.1) for x in (toxic, 1 - toxic)]
    hit, slip = first
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        odds = (np.log(prior / (1 - prior)) + votes @ (share * np.log(hit / slip))
                + (1 - votes) @ (share * np.log((1 - hit) / (1 - slip))))
        posterior = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        hit, slip = ((x @ votes + known * n) / (x.sum() + n) for x, known, n in zip(
            (posterior, 1 - posterior), first, (toxic.sum(), (1 - toxic).sum())))
        rest = votes - np.outer(posterior, hit) - np.outer(1 - posterior, slip)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        share = 1 / (np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread)) > 0.5).sum(axis=0).clip(1)
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1e-3,
                      rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by Newton steps."""
    rows = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    weight, w = weight / weight.sum(), np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(rows @ w).clip(-30, 30)))
        slope = rows.T @ (weight * (p - target)) + ridge @ w
        w -= np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", id: str = "doc_id",
                   sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` toxic and ``sample`` clean texts, picked by a hash of their id.

    ``labels`` has an id and a label of 0 or 1 per row; others are left out.
    Labels choose the voters and start the label model; the classifier learns
    from the label model's verdicts. Without labelled texts of both kinds every
    text scores 0.

    The ids are picked first. They are few, so they go to the documents, which
    stay where they are. Texts of any length train: the voters are found among
    the texts' traits in Spark, and only each text's votes reach the driver.
    """
    keep_batches_small()
    marks = labels.select(F.col(id).alias("id"), F.col(toxic).alias("toxic")).where("id IS NOT NULL")
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    chosen = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample) for k in (1, 0)]
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    found = stored(texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")
                   .select("id", "toxic", _traits("text").alias("traits")), "labelled_traits")
    counts = {r["toxic"]: r["count"] for r in found.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, -30.0)
    voters = find_voters(found, counts[1], counts[0])
    column = {v: i for i, v in enumerate(voters)}
    seen = F.array_sort(F.array_intersect("traits", F.array(*map(F.lit, voters)).cast("array<string>")))
    rows = found.select("id", "toxic", seen.alias("seen")).orderBy(F.desc("toxic"), "id", "seen").collect()
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, [column[t] for t in row["seen"]]] = 1
    kinds = [int(r["toxic"]) for r in rows]
    verdicts = label_model(votes, np.array(kinds, float))
    weights, bias = linear_classifier(votes, verdicts, np.array([sizes[k] / counts[k] for k in kinds]))
    return ToxicityModel(dict(zip(voters, weights.tolist())), bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; null and empty texts get the base rate's."""
    keep_batches_small()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.weights
        for texts in batches:
            odds = np.array([model.bias + sum(weights[t] for t in weights.keys() & traits(x)) for x in texts], float)
            yield pd.Series(1 / (1 + np.exp(-odds.clip(-30, 30))))

    return score(text)
