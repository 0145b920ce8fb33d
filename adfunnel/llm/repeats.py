"""Remove long passages that occur more than once, down to the byte.

A suffix array of all texts would list a suffix for every byte. Here the arrays are
sparse. Every window of ``length`` bytes picks the k-byte string in it with the smallest
hash, so equal windows pick the same string, and only suffixes that start at a picked
string are indexed, one in about seventy. A batch of documents becomes one such array,
sorted by the string that its suffixes begin with. The arrays form a logarithmic family:
a new one is scanned against each level for strings that both have, then joins as a level of
size one, and while the last two levels have the same size they are merged into one of
twice that size, so an entry is rewritten only as often as the number of batches can be halved.

The strings found in more than one place are then looked up among the documents' suffixes. A string that is
there once proves its windows unique. Where the windows around a string recur as a
whole, they are all removed. What is left, the windows at the edges of repeated
passages, is compared in small groups and then one by one.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.llm.shared import byte_groups, frugal, numbered, read_table, stored, with_keys

LENGTH = 200
BATCHES = 4
STEPS = (16, 1)  # neighbouring windows compared together at the edges of repeated passages
SEGMENT = 1 << 16  # window starts of a text handled at once
BUFFER = 1 << 17  # bytes handled at once, of one text or many

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
OF_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(BUFFER, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(INVERSE)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any strings in a buffer, from sums over its beginnings."""

    def __init__(self, data: bytes):
        values = OF_BYTE[np.frombuffer(data, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), (values * POWERS[: len(values)]).cumsum(dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts])

    def of_size(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:n]) * INVERSES[:n])


def _buffers(texts: pa.Array, length: int) -> Iterator[tuple[Hashes, np.ndarray]]:
    """Texts laid end to end, so that short ones are handled together.

    Each column of the second value tells of one part: its text, its place there, and its
    start and end in the buffer. The parts of a long text hold each of its windows once.
    """
    parts, places, size = [], [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or b""
        for at in range(0, len(text) - length + 1, SEGMENT):
            part = text[at : at + SEGMENT + length - 1]
            if size + len(part) > BUFFER:
                yield Hashes(b"".join(parts)), np.array(places).T
                parts, places, size = [], [], 0
            parts.append(part)
            places.append((i, at, size, size + len(part)))
            size += len(part)
    if parts:
        yield Hashes(b"".join(parts)), np.array(places).T


def picked_strings(buffer: Hashes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, first window, last window, hash) of each string that windows pick, in order.

    ``ends`` are the ends of the parts in the buffer; no window reaches beyond its part.
    """
    size = length // 3
    span = length - size + 1  # strings in a window
    hashes = buffer.of_size(size)
    low = np.uint64(BUFFER - 1)  # room for a place; of equal strings the first is picked
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(hashes) - span + 1], least[span - width :])
    inside = np.ones(len(least), bool)
    for end in ends[:-1]:
        inside[end - length + 1 : end] = False
    window = np.flatnonzero(inside)
    place = (least[window] & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    last = np.concatenate([first[1:], [len(place)]]) - 1
    place = place[first]
    return place, window[first], window[last], hashes[place]


def sparse_suffixes(documents: DataFrame, length: int) -> DataFrame:
    """(doc_id, place, first, last, key, whole) for each string that windows of a text pick.

    ``place`` is where it starts, ``first`` and ``last`` are the starts of the windows that pick it, ``key`` is its hash
    and ``whole`` that of all these windows together.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, columns = batch.column(0).to_numpy(), []
            for buffer, (text, at, start, end) in _buffers(batch.column(1), length):
                place, first, last, key = picked_strings(buffer, end, length)
                whole = buffer.of(first, last + length) + _mixed(((place - first) << 32 | (last - first)).astype(np.uint64))
                part = np.searchsorted(end, first, "right")
                moved = (at - start)[part]
                columns.append((ids[text[part]], place + moved, first + moved, last + moved, key.view(np.int64), whole.view(np.int64)))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)], names)

    names = ["doc_id", "place", "first", "last", "key", "whole"]
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(frugal(index), ", ".join(f"{n} long" for n in names))


class IndexFamily:
    """Levels of (key, n), sorted by key; ``sizes`` counts the batches in each.

    The levels stay when a batch has been added, so later batches need no look at earlier texts.
    """

    def __init__(self) -> None:
        self.levels: list[DataFrame] = []
        self.sizes: list[int] = []
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch, scan it against each level for keys that both have, then merge levels of equal size."""
        level, size = stored(suffixes.groupBy("key").agg(F.count("*").alias("n")).sortWithinPartitions("key"), "suffix-level"), 1
        found = level.where("n > 1").select("key")
        for other in self.levels:
            found = found.union(level.select("key").join(other.select("key").hint("merge"), "key"))
        self.matches.append(stored(found.distinct(), "matches"))
        while self.sizes and self.sizes[-1] == size:
            both = level.union(self.levels.pop()).groupBy("key").agg(F.sum("n").alias("n"))
            level = stored(both.sortWithinPartitions("key"), "suffix-level")
            size += self.sizes.pop()
        self.levels.append(level)
        self.sizes.append(size)

    def repeated(self) -> DataFrame:
        """Keys that occur more than once in all batches together."""
        return functools.reduce(DataFrame.union, self.matches).distinct()


def _smaller(length: int, step: int):
    """Split the windows of the strings listed for a document into groups of ``step`` neighbours.

    Groups are counted from the picked string, so equal surroundings are split alike.
    ``key`` is the hash of what all windows of a full group have in common, ``whole`` that
    of the group's own windows together.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed, columns = batch.column(0).to_numpy(), batch.column(2), []
            row = np.repeat(np.arange(batch.num_rows), np.diff(listed.offsets.to_numpy()))
            place, first, last, times = (listed.flatten().field(c).to_numpy() for c in range(4))
            part = row << 32 | first // SEGMENT
            order = np.argsort(part, kind="stable")
            row, place, first, last, times, part = (x[order] for x in (row, place, first, last, times, part))
            for buffer, (text, at, start, _) in _buffers(batch.column(1), length):
                parts = text << 32 | at // SEGMENT
                own = slice(np.searchsorted(part, parts[0]), np.searchsorted(part, parts[-1], "right"))
                moved = (start - at)[np.searchsorted(parts, part[own])]
                p, low, high = place[own] + moved, first[own] + moved, last[own] + moved
                nearest, farthest = (p - high) // step, (p - low) // step
                counts = farthest - nearest + 1
                p, low, high, moved, doc_id, times_of = (np.repeat(x, counts) for x in (p, low, high, moved, ids[row[own]], times[own]))
                group = np.arange(counts.sum()) + np.repeat(nearest - counts.cumsum() + counts, counts)
                latest = p - group * step  # start of the last window of a full group
                low, high = np.maximum(low, latest - step + 1), np.minimum(high, latest)
                key = buffer.of(latest, latest - step + 1 + length)
                whole = key
                if step > 1:
                    whole = buffer.of(low, high + length) + _mixed(((p - low) << 32 | (high - low)).astype(np.uint64))
                columns.append((doc_id, p - moved, low - moved, high - moved, key.view(np.int64), whole.view(np.int64), times_of))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)], names)

    names = ["doc_id", "place", "first", "last", "key", "whole", "times"]
    return frugal(split)


def _compare(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of windows that recur as a whole, and what has to be split to tell.

    ``found`` holds strings whose key occurs more than once. A string with ``times`` 2
    stands for copies that are settled already, and is there for others to match.
    """
    example = F.min(F.struct("doc_id", "place", "first", "last")).alias("example")
    kinds = stored(found.groupBy("key", "whole").agg(F.sum("times").alias("n"), example), "surroundings")
    recurring = stored(kinds.where("n > 1").select("key", "whole"), "recurring")
    sure = found.where("times = 1").join(recurring, ["key", "whole"]).select("doc_id", "first", "last")
    partly = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    edges = kinds.join(partly, "key").select("example.*", F.least("n", F.lit(2).cast("long")).alias("times"))
    return stored(sure, "runs"), stored(edges, "edges")


def repeated_windows(documents: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """(doc_id, first, last): runs of window starts whose ``length`` bytes also start elsewhere.

    Ids are longs, one for each text.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    suffixes = stored(sparse_suffixes(documents, length).select("*", batch), "suffixes", ["batch"])
    family = IndexFamily()
    for i in range(batches):
        family.add(suffixes.where(F.col("batch") == i))
    found = suffixes.join(stored(family.repeated(), "repeated-keys"), "key").withColumn("times", F.lit(1).cast("long"))
    runs, edges = _compare(stored(found.drop("batch"), "found-suffixes"))

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    for step in STEPS:
        listed = edges.groupBy("doc_id").agg(F.collect_list(F.struct("place", "first", "last", "times")).alias("listed"))
        pieces = with_keys(texts, edges, "doc_id").join(listed, "doc_id").select("doc_id", "text", "listed")
        pieces = stored(pieces.mapInArrow(_smaller(length, step), found.select("doc_id", "place", "first", "last", "key", "whole", "times").schema), "pieces")
        again = pieces.groupBy("key").agg(F.sum("times").alias("n")).where("n > 1").select("key")
        more, edges = _compare(stored(pieces.join(stored(again, "repeated-keys"), "key"), "found-pieces"))
        runs = runs.union(more)
    return runs


CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
CHUNK = 1 << 20  # bytes of texts cut at once; a longer text is cut alone


def _cut(length: int, as_text: bool):
    """What is left of each text, with counts of the bytes and runs removed, after the columns that go before it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(a, b - a) for batch in batches for a, b in byte_groups(batch.column(batch.num_columns - 2), CHUNK)):
            *before, texts, listed = part.columns
            rows = []
            for text, runs in zip(texts, listed, strict=True):
                text, removed, spans = text.as_py() or b"", 0, 0
                kept = text
                if runs.is_valid:
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, runs.values.field(0).to_numpy(), 1)
                    np.add.at(change, runs.values.field(1).to_numpy() + length, -1)
                    gone = change.cumsum()[:-1] > 0
                    removed = int(gone.sum())
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((len(text), removed, spans, digest, kept.decode("utf-8", "ignore") if as_text else kept))
            made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*before, *made], [*part.schema.names[:-2], *names])

    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string() if as_text else pa.binary()]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "text" if as_text else "kept"]
    return frugal(cut)


def remove_repeats(
    documents: DataFrame, length: int = LENGTH, carried: Sequence[str] = (), from_files: bool = False, as_text: bool = False
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row, after doc_id its columns ``carried``.

    A byte is removed if a string of ``length`` bytes covers it that also starts at another
    place, in the same text or any other, overlapping or not. All copies go, the first
    one too. ``kept`` holds the bytes left, which may begin or end inside a character. With ``as_text``
    there is a string ``text`` instead, without such halves of characters.
    Null texts are empty, long ones are handled whole, and an empty table gives an empty one. Ids can be null or
    repeat; each row is a text of its own. For ``from_files`` see :func:`adfunnel.llm.shared.numbered`.
    """
    rows, row = numbered(documents, from_files)
    rows = rows.select(row, "doc_id", *carried, F.col("text").cast("binary").alias("text"))
    runs = repeated_windows(rows.select(F.col(row).alias("doc_id"), "text"), length)
    runs = stored(runs.groupBy(F.col("doc_id").alias(row)).agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs")
    touched = with_keys(rows, runs, row).join(runs, row).select("doc_id", *carried, "text", "runs")
    none = F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")
    whole = with_keys(rows, runs, row, there=False).select("doc_id", *carried, "text", none)
    schema = StructType([*touched.schema.fields[:-2], *StructType.fromDDL(CUT + ("text string" if as_text else "kept binary")).fields])
    cut = _cut(length, as_text)
    return touched.mapInArrow(cut, schema).union(whole.mapInArrow(cut, schema))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 200 bytes takes from every document."""
    return remove_repeats(read_table(spark, folder, "documents"), from_files=True).drop("kept")
