"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only positive examples are trusted.  Unlabelled text holds toxic and clean
documents in a known proportion (the class prior), so the risk on clean text is
the risk on all text less the toxic share of it.  That difference cannot be
negative in truth; when the estimate is, training undoes it instead of
following it (non-negative positive-unlabelled learning).

The classifier is linear over the presence of words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.executors import ship_by_value
from feedmill.llm.storage import stored
from feedmill.llm.texts import with_result
from feedmill.llm.tokens import Known

ship_by_value(__name__)

# Bounds of the training sample, in documents.
TOXIC_EXAMPLES = 5_000
UNLABELLED_EXAMPLES = 15_000
PREFIXES = (4, 5, 6)
CACHED_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, which end in ``*``."""
    return [word, *[f"{word[:n]}*" for n in PREFIXES if len(word) >= n]]


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class FeatureFinder:
    """Numbers of the known features that a text has."""

    def __init__(self, features: list[str]):
        numbers = {f: n for n, f in enumerate(features)}
        self.of_word = Known(lambda word: tuple(numbers[f] for f in features_of(word) if f in numbers))

    def __call__(self, text: str | None) -> list[int]:
        self.of_word.shrink(CACHED_WORDS)
        return sorted(set().union(*filter(None, map(self.of_word.__getitem__, words_of(text)))))


class Classifier(NamedTuple):
    features: list[str]
    weights: list[float]
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[list[int]], unlabelled: list[list[int]], n_features: int, prior: float,
        steps: int = 600, rate: float = 0.05, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with logistic loss,
    by Adam over the whole sample."""
    def table(rows):
        return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]),
                np.fromiter((f for r in rows for f in r), np.int64), max(1, len(rows)))

    def gradient(rows, features, n, slope):
        return np.append(np.bincount(features, slope[rows], n_features), slope.sum()) / n

    p, u = table(toxic), table(unlabelled)
    w, mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        at_p, at_u = (w[-1] + np.bincount(t[0], w[t[1]], t[2]) for t in (p, u))
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        clean = gradient(*u, _sigmoid(at_u)) - prior * gradient(*p, _sigmoid(at_p))
        g = -clean if clean_risk < 0 else clean - prior * gradient(*p, _sigmoid(-at_p))
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None,
                   doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Classifier:
    """Train on the documents that ``labels`` marks with 1, and on unlabelled ones.

    The sample is bounded by ``TOXIC_EXAMPLES`` and ``UNLABELLED_EXAMPLES``.
    ``prior`` is the toxic share of all documents, by default that of the
    labelled ones.  Without toxic examples the classifier scores every text with
    the prior, 0 by default.  Null texts have no words, a repeated id counts with
    all its texts, and labels without an id or a mark are left out.
    """
    spark = docs.sparkSession
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    if prior is None:
        prior = marks.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-6), 0.5)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def drawn(ids: DataFrame, n: int) -> DataFrame:
        return ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(n)

    chosen = drawn(marks.where("toxic = 1").join(texts.select("id"), "id", "left_semi"), TOXIC_EXAMPLES).withColumn("toxic", F.lit(True))
    chosen = chosen.union(drawn(texts.where("id IS NOT NULL"), UNLABELLED_EXAMPLES).withColumn("toxic", F.lit(False)))
    # At most as many rows as the two bounds say.
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "examples")

    def bearers(rows: DataFrame, features_in: Callable[[], Callable[[str | None], Iterable]], kind: str) -> DataFrame:
        """How many documents have each feature, summed in the tasks first."""
        def count(batches):
            find, total = features_in(), {}
            for batch in batches:
                for x in batch["text"]:
                    for f in find(x):
                        total[f] = total.get(f, 0) + 1
            if total:
                yield pd.DataFrame({"feature": list(total), "n": list(total.values())})

        return rows.mapInPandas(count, f"feature {kind}, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    every = bearers(sample.where("toxic"), lambda: lambda x: {f for w in words_of(x) for f in features_of(w)}, "string")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    # Of as many features, chance alone would put hardly one in toxic texts only so often.
    least = max(2, math.ceil(-math.log(max(1, every.count())) / math.log(prior)))
    features = sorted(r["feature"] for r in every.where(F.col("n") >= least).select("feature").collect())
    sent = spark.sparkContext.broadcast(features)
    shares = {}
    for kind in (True, False):
        shares[kind] = np.zeros(len(features))
        for r in bearers(sample.where(F.col("toxic") == kind), lambda: FeatureFinder(sent.value), "long").collect():
            shares[kind][r["feature"]] = r["n"] / sizes[kind]
    # Features of which most bearers are toxic, by the prior; the others say little.
    telling = [features[n] for n in np.flatnonzero(prior * shares[True] > 0.5 * shares[False])]
    if not telling:
        return Classifier([], [], float(np.log(prior / (1 - prior))))
    sent = spark.sparkContext.broadcast(telling)

    def start():
        find = FeatureFinder(sent.value)
        return lambda some: [find(x) for x in some]

    rows = with_result(sample, "text", "found", "array<int>", start).select("toxic", "found").collect()
    toxic_rows, others = ([r["found"] for r in rows if r["toxic"] == kind] for kind in (True, False))
    weights, bias = fit(toxic_rows, others, len(telling), prior)
    return Classifier(telling, weights.tolist(), bias)


def score_toxicity(docs: DataFrame, classifier: Classifier, into: str, text: str = "text") -> DataFrame:
    """Add column ``into``: the score (0 to 1) of each whole text, and of nothing
    else.  Null and empty texts score like a text without telling words."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def start():
        features, weights, bias = sent.value
        find, weights = FeatureFinder(features), np.array([*weights, 0.0])
        return lambda texts: [float(_sigmoid(bias + weights[find(x)].sum())) for x in texts]

    return with_result(docs, text, into, "double", start)
