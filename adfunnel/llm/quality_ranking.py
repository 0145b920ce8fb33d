"""Document quality learned from preference pairs.

A pair says that a document labelled good is better than one labelled bad. The
Bradley-Terry model gives each document a score such that the better one of a pair wins
with the odds exp(difference); the score is a weighted sum of the document's features,
so fitting it is logistic regression on feature differences. Pairs fix only the order of
documents. The line between good and bad is a quantile of the training scores, the
share of bad labels.

All labelled documents take part. They are dealt into groups by the hash of their ids, and
within its group each is paired with several of the other kind. The differences stay on the
executors, which add up the slope and curvature of the loss for each Newton step.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.labelled import held_out, training_labels
from adfunnel.llm.shared import frugal, read_table, stored

#: Pairs that a document takes part in, or more if its kind is the rarer one.
PARTNERS = 4
#: Documents paired among each other, and how many of the rarer kind there should be; the latter decides.
GROUP, RARER = 4096, 32
RIDGE = 1e-3
#: A document at the line between good and bad gets this score.
CUT = 0.3

PROSE_SIGNS = b".,;:'\"-()"
FEATURES = (
    "upper-case share of letters", "digits", "exclamation and question marks", "other signs", "outside ASCII",
    "white space", "words ending in a sign", "repeats of the word before", "most common word", "distinct words",
    "repeated lines", "word length", "log of words",
)


def features(text: bytes | None) -> list[float]:
    """The values of ``FEATURES``, shares unless they say otherwise; all zero without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower, digits = n[65:91].sum(), n[97:123].sum(), n[48:58].sum()
    marks, space = n[33] + n[63], n[32] + n[9:14].sum()
    prose = n[list(PROSE_SIGNS)].sum()
    signs = n[33:127].sum() - upper - lower - digits - marks - prose
    counts, lines = Counter(words), [x for x in text.split(b"\n") if x.strip()]
    odd_ends = sum(c for w, c in counts.items() if w[-1] < 128 and not w[-1:].isalnum() and w[-1] not in PROSE_SIGNS)
    size, total = len(text), len(words)
    return [
        upper / max(1, upper + lower), digits / size, marks / size, signs / size, n[128:].sum() / size, space / size,
        odd_ends / total, sum(a == b for a, b in zip(words, words[1:], strict=False)) / total,
        counts.most_common(1)[0][1] / total, len(counts) / total,
        1 - len(set(lines)) / len(lines), min(50.0, (size - space) / total), math.log(total),
    ]


class Ranking(NamedTuple):
    """A score is ``weights`` times the standardised features; ``cut`` lies between good and bad."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.mean) / self.deviation, -8, 8)

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut is at ``CUT``."""
        scores = self.scaled(values) @ self.weights
        return 1 / (1 + np.exp(-np.clip(scores - self.cut + math.log(CUT / (1 - CUT)), -30, 30)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def differences(scale: Ranking):
    """Features of a good document less those of a bad one, for the pairs of a group of labelled documents."""

    def pair(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        values, labels = _matrix(group["features"].combine_chunks()), group["label"].to_numpy()
        order = np.lexsort([*values.T, labels])  # the same pairs however the rows arrive
        order = np.random.default_rng(7).permutation(order)
        good, bad = (scale.scaled(values[order[labels[order] == y]]) for y in (1, 0))
        found = np.empty((0, len(FEATURES)))
        if len(good) and len(bad):
            i = np.arange(max(len(good), len(bad)))
            found = np.concatenate([good[i % len(good)] - bad[(i + k) % len(bad)] for k in range(PARTNERS)])
        ends = pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32())
        return pa.table({"difference": pa.ListArray.from_arrays(ends, pa.array(found.ravel(), pa.float64()))})

    return pair


def newton_step(pairs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The change of ``weights`` that lowers the logistic loss over all pairs."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(weights)
        n, slope, curve = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            difference = _matrix(batch.column(0))
            lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
            n += len(difference)
            slope += difference.T @ lost
            curve += (difference * (lost * (1 - lost))[:, None]).T @ difference
        yield pa.RecordBatch.from_pydict({"sums": [[float(n), *slope, *curve.ravel()]]})

    n, *sums = np.sum([r.sums for r in pairs.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
    slope, curve = np.array(sums[: len(weights)]), np.array(sums[len(weights) :]).reshape(len(weights), -1)
    return np.linalg.solve(curve / n + RIDGE * np.eye(len(weights)), slope / n - RIDGE * weights)


def value_at(numbers: DataFrame, column: str, place: int) -> float:
    """The number with ``place`` others before it in ascending order, to nine digits of the range, from counts of all."""
    low, high = numbers.agg(F.min(column), F.max(column)).first()
    bins = 4096
    for _ in range(3):
        width = (high - low) / bins
        if width <= 0:
            break
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")
        # What lies below the range counts as bin -1, what lies above it never matters.
        counts = numbers.where(F.col(column) <= high).groupBy(F.greatest(at, F.lit(-1)).alias("bin")).count().collect()
        before = 0
        for found, n in sorted(counts):
            if before + n > place:
                break
            before += n
        low, high = low + max(found, 0) * width, low + (max(found, 0) + 1) * width
    return (low + high) / 2


def fit_ranking(labelled: DataFrame) -> Ranking:
    """Fit the Bradley-Terry model to all of ``labelled``: (doc_id, features, label), 1 for good and 0 for bad.

    With only one kind of label there are no pairs: all documents then score alike,
    above the cut if the labels are 1 or there are none, below it if they are 0.
    """
    size = len(FEATURES)
    each = [F.col("features")[i] for i in range(size)]
    total, bad, *moments = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 0), *map(F.avg, each), *map(F.stddev_pop, each)
    ).first()
    if bad in (0, total):
        return Ranking(np.zeros(size), np.ones(size), np.zeros(size), 2.0 if bad else -2.0)
    ranking = Ranking(np.array(moments[:size]), np.array(moments[size:]) + 1e-6, np.zeros(size), 0.0)
    groups = max(1, min(total // GROUP, min(bad, total - bad) // RARER))
    dealt = labelled.select("features", "label", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"))
    pairs = stored(dealt.groupBy("group").applyInArrow(differences(ranking), "difference array<double>"), "quality-pairs")
    for _ in range(25):
        step = newton_step(pairs, ranking.weights)
        ranking = ranking._replace(weights=ranking.weights + step)
        if np.abs(step).max() < 1e-6:
            break

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(ranking.scaled(np.array(rows.tolist(), dtype=float).reshape(-1, size)) @ ranking.weights)

    scores = stored(labelled.select(score("features").alias("score")), "quality-scores")
    return ranking._replace(cut=(value_at(scores, "score", bad - 1) + value_at(scores, "score", bad)) / 2)


def feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    @frugal
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t) for t in texts])

    return measure(text.cast("binary"))


def score_quality(documents: DataFrame, labels: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, after them its columns ``carried``.

    ``labels`` holds (doc_id, quality), 1 for good and 0 for bad; others and null are
    left out, as are held-out documents. Nothing but the text enters a score. Null and
    empty texts get a score too, repeated rows one each.
    """
    measured = documents.select("doc_id", feature_column(F.col("text")).alias("features"), *carried)
    measured = stored(measured, "quality-features")
    labelled = measured.join(training_labels(labels, "quality"), "doc_id").select("doc_id", "features", "label")
    ranking = fit_ranking(stored(labelled, "quality-labelled"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(ranking.probability(np.array(rows.tolist(), dtype=float).reshape(-1, len(FEATURES))))

    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("features").alias("score"), *carried)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= CUT).cast("int").alias("predicted"), *carried)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
