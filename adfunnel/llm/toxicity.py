"""Toxic documents, insults in disguise included.

Writers hide insults by swapping letters for digits and signs, by spacing a word out or
by repeating letters. Each of these is noise on a channel that carried plain letters.
A character model counts four-letter sequences over all documents. For a word
that may be disguised, every character becomes a step of a lattice with the letters that
it can stand for, and the Viterbi path is the reading that the character model finds most
likely, less the cost of each change. The restored text is then scored by the words, and
beginnings of words, that mark toxic documents among the labelled ones.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.labelled import held_out, training_labels
from adfunnel.llm.shared import BROADCAST_KEYS, read_table, stored

#: A mark must be at least so much likelier to be one than a chance find (log-likelihood ratio).
LEAST_EVIDENCE = 20.0
STEMS = (4, 5)  # beginnings of words that can be marks, in letters

#: Letters that a digit or sign can stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Seen in a word that may be disguised: a l3tter swapped, r-u-n-s of single letters, one repeated.
DISGUISED = re.compile(r"[0-9@$!|+(*]|(?:[^\W\d_][._*-]){2,}[^\W\d_]|([^\W\d_])\1")
REPEATED = re.compile(r"(.)\1")
SIGNS = "".join(STANDS_FOR)
EDGES = "!|+(*._-,;:?)\"'%&#/"
WORD = re.compile(r"[^\W\d_]+")

SYMBOLS = 28  # 0: no letter, 1 to 26: a to z, 27: any other letter
CODES = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256))
CONTINUED = bytes(range(128, 192))  # later bytes of a character in UTF-8
#: Log odds that marks must bring beyond the share of toxic documents. A word and its beginnings are up to
#: three marks of one finding, so a single weak finding doesn't decide.
CAUTION = 5.0
#: Costs of reading a sign as a letter, a repeated letter as nothing, a sign or a gap as the end of a word.
SWAP, DROP, BREAK, SPLIT = 1.0, 0.5, 8.0, 2.0
#: Cost of reading a double letter as a single one. Many words have one, and a shorter reading is likelier by itself.
SINGLE = 3.0

LETTER_CODES = {chr(96 + code): code for code in range(1, 27)}  # 27 for any other letter
#: Steps of the lattice: what is read, its code (none if nothing is read) and the cost.
SIGN_STEPS = {sign: (*((c, LETTER_CODES[c], SWAP) for c in letters), (" ", 0, BREAK)) for sign, letters in STANDS_FOR.items()}
GAP_STEPS = (("", None, 0.0), (" ", 0, SPLIT))


def count_sequences(text: bytes, counts: np.ndarray) -> None:
    """Add the four-character sequences of a text to ``counts``, shape (SYMBOLS^4,)."""
    codes = np.frombuffer(b"\0" + text.translate(CODES, CONTINUED) + b"\0", np.uint8)
    for at in range(0, len(codes) - 3, 1 << 16):  # small enough to stay in the processor's cache
        part = codes[at : at + (1 << 16) + 3].astype(np.int64)
        pairs = part[:-1] * SYMBOLS + part[1:]
        np.add.at(counts, pairs[:-2] * SYMBOLS**2 + pairs[2:], 1)


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of a character after three others, shape (SYMBOLS^3, SYMBOLS), from all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SYMBOLS**4, np.int64)
        for batch in batches:
            for text in batch["text"]:
                count_sequences(text or b"", counts)
        sequence = np.flatnonzero(counts)
        yield pd.DataFrame({"sequence": sequence, "n": counts[sequence]})

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "sequence long, n long")
    total = counted.groupBy("sequence").agg(F.sum("n").alias("n")).toPandas()  # at most SYMBOLS^4 rows
    counts = np.zeros(SYMBOLS**4)
    counts[total["sequence"].to_numpy(dtype=np.int64)] = total["n"]
    counts = counts.reshape([SYMBOLS] * 4)
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(4):  # each order falls back on the one below
        seen = counts.sum(axis=tuple(range(3 - order)))
        likely = (seen + 5 * likely) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(likely).reshape(-1, SYMBOLS).astype(np.float32)


def restore_word(word: str, model: Sequence[float]) -> str:
    """The likeliest plain reading of a disguised word: the best path through its lattice.

    ``model`` is the character model as a flat array of floats, which is faster for single values.
    """
    best: dict[int, tuple[float, str]] = {0: (0.0, "")}  # by the last three codes
    before = ""
    for i, sign in enumerate(word):
        if sign in SIGN_STEPS:
            steps = SIGN_STEPS[sign]
        elif not sign.isalpha():
            steps = GAP_STEPS
        else:
            code = LETTER_CODES.get(sign, 27)
            if sign != before:
                steps = ((sign, code, 0.0),)
            elif word[i - 2 : i - 1] == sign or word[i + 1 : i + 2] == sign:
                steps = ((sign, code, 0.0), ("", None, DROP))
            else:
                steps = ((sign, code, 0.0), ("", None, SINGLE))
        before = sign
        after: dict[int, tuple[float, str]] = {}
        for state, (score, text) in best.items():
            for letter, code, cost in steps:
                if code is None:
                    now, to = score - cost, state
                else:
                    to = state * SYMBOLS + code
                    now = score + model[to] - cost
                    to %= SYMBOLS**3
                if to not in after or now > after[to][0]:
                    after[to] = (now, text + letter)
        best = after
    return max([(score + model[state * SYMBOLS], text) for state, (score, text) in best.items()])[1]


class Restorer:
    """Finds the marks in texts after restoring what is disguised, and remembers words that it has met.

    A mark is a word, or its beginning followed by a hyphen. With
    ``known`` only those marks are given.
    """

    def __init__(self, model: np.ndarray, known: Set[str] | None = None):
        self.model, self.known = array("f", model.ravel()), known
        self.words_of = lru_cache(1 << 17)(self._words_of)

    def _readings(self, piece: str) -> Iterator[str]:
        """The piece restored; signs at its edges are read as punctuation and as letters."""
        core = piece.strip(EDGES)
        if not WORD.search(core):
            return
        before, _, after = piece.partition(core)
        before = before[len(before.rstrip(SIGNS)) :]
        after = after[: len(after) - len(after.lstrip(SIGNS))]
        for start in {"", before}:
            for end in {"", after}:
                word = start + core + end
                yield restore_word(word, self.model) if " " in word or DISGUISED.search(word) else word

    def _words_of(self, piece: str) -> tuple[str, ...]:
        word = piece.rstrip(".,")
        if word.isalpha():
            return (restore_word(word, self.model) if REPEATED.search(word) else word,)
        return tuple({w for reading in self._readings(piece) for w in WORD.findall(reading)})

    def marks(self, text: str | None) -> set[str]:
        pieces = (text or "").lower().split()
        single = [i for i, piece in enumerate(pieces) if len(piece) == 1 and (piece.isalpha() or piece in STANDS_FOR)]
        spaced = []  # three single letters in a row or more, or signs for them, may be one word
        for _, run in groupby(enumerate(single), lambda x: x[1] - x[0]):
            places = [i for _, i in run]
            if len(places) > 2:
                spaced.append(" ".join(pieces[places[0] : places[-1] + 1]))
        pieces = {*pieces, *spaced}
        plain = {piece for piece in pieces if piece.isalpha() and not REPEATED.search(piece)}  # faster than to look them up
        words = plain.union(*map(self.words_of, pieces - plain))
        marks = words.union([w[: STEMS[0]] + "-" for w in words], [w[: STEMS[1]] + "-" for w in words])
        return marks if self.known is None else marks & self.known


def labelled_texts(documents: DataFrame, chosen: DataFrame, n_labels: int) -> DataFrame:
    """(text, label) of each labelled document. Up to ``BROADCAST_KEYS`` labels are broadcast, so that no text is shuffled."""
    if n_labels <= BROADCAST_KEYS:
        chosen = F.broadcast(chosen)
    return documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def learn_marks(documents: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Log odds that each mark adds, and those of a document without any."""
    chosen = stored(training_labels(labels, "toxic"), "toxic-labels")
    totals = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                in_toxic, in_clean = Counter(), Counter()
                for text, label in zip(part["text"], part["label"], strict=True):
                    (in_toxic if label else in_clean).update(restorer.marks(text))
                # Only marks of toxic documents matter, but the counts of clean ones can come from any task.
                marks = list(in_toxic | in_clean)
                yield pd.DataFrame({"mark": marks, "t": [in_toxic[m] for m in marks], "c": [in_clean[m] for m in marks]})

    sums = labelled_texts(documents, chosen, toxic + clean).mapInPandas(count, "mark string, t long, c long").groupBy("mark").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    # Twice the log-likelihood ratio of "toxic documents have it more often" against "all have it alike".
    t, c, n = F.col("t"), F.col("c"), max(1, toxic + clean)
    part = lambda seen, total: F.when(seen > 0, seen * F.log(seen * n / ((t + c) * F.lit(max(1, total))))).otherwise(0.0)
    evidence = 2 * (part(t, toxic) + part(c, clean))
    strong = sums.where((t * F.lit(clean) > c * F.lit(toxic)) & (evidence >= LEAST_EVIDENCE)).toPandas()
    odds = np.log((strong["t"] + 0.1) / (toxic + 0.2)) - np.log((strong["c"] + 0.1) / (clean + 0.2))
    return dict(zip(strong["mark"], odds.astype(float), strict=True)), math.log((toxic + 1) / (clean + 1)) - CAUTION


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``labels`` holds (doc_id, toxic), 1 for toxic and 0 for clean; others and null are
    left out, as are held-out documents. Nothing but the text enters a score. Null and
    empty texts have no marks and score low. Without labels all documents score alike.
    """
    model = character_model(documents)
    weights, base = learn_marks(documents, labels, model)
    shared = documents.sparkSession.sparkContext.broadcast((model, weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, weights = shared.value
        restorer = Restorer(model, weights.keys())
        for texts in batches:
            odds = np.array([base + sum(weights[m] for m in restorer.marks(t)) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
