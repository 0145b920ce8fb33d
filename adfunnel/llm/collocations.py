"""Find phrases whose words occur together far more often than by chance.

Every place in a text where a word starts is a suffix, of which the first five words
count. A first pass counts the words, and how many suffixes fall to each of about a million
buckets by their leading two words. A suffix ends before the first word that is too rare for any
frequent phrase, and is abandoned if fewer than two words are left. The others are routed to parts by
bucket, so that all suffixes with the same leading words meet. This takes several turns, each with its
own range of buckets, since all suffixes together take several times the room of the texts. Each part is sorted by
a multikey quicksort: three-way partitions around a pivot word, first by the first
word, then by the next. The size of a partition of equal words is the count of that
phrase, and partitions that are too small are abandoned unsorted.

Buckets too large for one part are split by the whole suffix. Their partitions hold only
part of each count, so none is abandoned, and the counts are added up afterwards.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.shared import byte_groups, frugal, read_table, release_memory, stored

LONGEST = 5  # words in a phrase
LEAST = 100  # occurrences of a phrase
BUCKET_BITS = 20
PART = 125_000  # suffixes sorted together, about
SPLIT = 1_000_000  # a bucket with more suffixes is split
TURNS = 3  # only the suffixes of one turn are on disk at once
BYTES = 1 << 20  # of texts handled at once; a longer text is handled alone

SHORT = 1 << 20  # words that travel under a short name; others are spelled out
DIGITS = [chr(c) for c in range(33, 127)]  # of short names

SPACE, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = SPACE
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def _text_groups(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """(language, texts) of a batch with the columns lang and text, a few megabytes at once."""
    for lang in pc.unique(batch.column("lang")):
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.large_binary())
        for start, end in byte_groups(texts, BYTES):
            yield lang.as_py(), texts.slice(start, end - start)


def words_and_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``texts``, and for each the number of its piece; a phrase lies within one piece."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kind = KIND[data]
    inside = kind == 0
    first = offsets[:-1] - offsets[0]
    first = first[first < len(data)]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    start[first] = inside[first]
    ended = kind == BREAK
    pieces = ended.cumsum(dtype=np.int32)
    begun = np.zeros(len(data), bool)
    begun[first] = True
    pieces += begun.cumsum(dtype=np.int32)
    places = np.flatnonzero(start)
    letters = LOWER[data[inside]]
    begins = np.append(inside.cumsum(dtype=np.int32)[places] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(begins), pa.py_buffer(letters))
    return words.cast(pa.string()).dictionary_encode(), pieces[places]


def _buckets(lang: str, hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Bucket of the leading two words, given by their hashes."""
    salt = pd.util.hash_array(np.array([lang], object))[0]
    pair = ((hashes ^ salt) * MIX + following) * MIX
    return (pair >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    known = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[words.indices.to_numpy()]


def count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n) for words and (bucket, n) for leading pairs, each null where the other is meant."""
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for lang, texts in _text_groups(batch):
            words, pieces = words_and_pieces(texts)
            if not len(words):
                continue
            counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            size = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size), words.dictionary, pa.nulls(size, pa.int32()), pa.array(counts)], COUNT_NAMES
            )
            hashes, pair = _word_hashes(words), pieces[1:] == pieces[:-1]
            totals += np.bincount(_buckets(lang, hashes[:-1][pair], hashes[1:][pair]), minlength=len(totals))
    used = np.flatnonzero(totals)
    nothing = pa.nulls(len(used), pa.string())
    yield pa.RecordBatch.from_arrays([nothing, nothing, pa.array(used, pa.int32()), pa.array(totals[used])], COUNT_NAMES)


COUNT_NAMES = ["lang", "word", "bucket", "n"]


def _short_name(number: int) -> str:
    """A tab, which no word contains, and the number in as few signs as possible."""
    name = ""
    while True:
        number, digit = divmod(number, len(DIGITS))
        name = DIGITS[digit] + name
        if not number:
            return "\t" + name
        number -= 1


class Names:
    """Short names for the most common words of each language.

    ``complete`` says that all frequent words have one, so that any other word is too rare.
    """

    def __init__(self, words: pa.Table, complete: bool):
        self.complete = complete
        langs = words["lang"].to_numpy()
        self.words = {lang: words["word"].combine_chunks().filter(pa.array(langs == lang)) for lang in set(langs)}
        longest = max(map(len, self.words.values()), default=0)
        self.names = pa.array([_short_name(i) for i in range(longest)], pa.string())
        self.nothing = pa.array([], pa.string())

    def of(self, lang: str, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """What stands for each word, and whether it may be frequent."""
        number = pc.index_in(words, value_set=self.words.get(lang, self.nothing))
        spelled = pc.binary_join_element_wise(" ", words, "")
        frequent = number.is_valid().to_numpy(zero_copy_only=False) | (not self.complete)
        return pc.coalesce(self.names.take(number), spelled), frequent

    def back(self, lang: str, tokens: list[str]) -> str:
        """The phrase that a suffix's tokens stand for."""
        words = self.words.get(lang, self.nothing)
        return " ".join(words[self.number(t)].as_py() if t.startswith("\t") else t for t in tokens)

    @staticmethod
    def number(name: str) -> int:
        number = -1
        for sign in name[1:]:
            number = (number + 1) * len(DIGITS) + ord(sign) - ord(DIGITS[0])
        return number


class Routes:
    """Part for each bucket; negative parts for buckets that are split."""

    def __init__(self, buckets: np.ndarray, totals: np.ndarray):
        self.part = np.zeros(1 << BUCKET_BITS, np.int64)
        self.ways = np.ones(1 << BUCKET_BITS, np.int64)
        small = totals <= SPLIT
        self.part[buckets[small]] = 1 + totals[small].cumsum() // PART
        ways = -(-totals[~small] // SPLIT)
        self.part[buckets[~small]] = -ways.cumsum()
        self.ways[buckets[~small]] = ways

    def of(self, buckets: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        part, ways = self.part[buckets], self.ways[buckets]
        return np.where(part < 0, part + (suffixes % ways.astype(np.uint64)).astype(np.int64), part)


def _routed_suffixes(routes: Routes, names_of_words: Names, turn: int):
    """(part, lang, suffix, n): this turn's suffixes of two words or more that may be frequent, equal ones of a batch together."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _text_groups(batch):
                words, pieces = words_and_pieces(texts)
                if len(words) < 2:
                    continue
                hashes, codes = _word_hashes(words), words.indices.to_numpy()
                tokens, frequent = names_of_words.of(lang, words.dictionary)
                frequent = frequent[codes]
                live = np.append((pieces[1:] == pieces[:-1]) & frequent[1:] & frequent[:-1], False)  # goes on to the next word
                place, last = np.flatnonzero(live), len(codes) - 1
                buckets = _buckets(lang, hashes[place], hashes[place + 1])
                own = buckets * TURNS >> BUCKET_BITS == turn
                place, buckets = place[own], buckets[own]
                on = np.ones(len(place), bool)
                columns, whole = [], np.zeros(len(place), np.uint64)
                for k in range(LONGEST):
                    if k:
                        on &= live[np.minimum(place + k - 1, last)]
                    at = np.minimum(place + k, last)
                    columns.append(pa.array(codes[at], mask=~on))
                    whole = (whole + hashes[at] * on) * MIX
                part = pa.array(routes.of(buckets, whole >> np.uint64(20)))
                names = [f"w{k}" for k in range(LONGEST)]
                equal = pa.table([part, *columns], ["part", *names]).group_by(["part", *names]).aggregate([([], "count_all")])
                texts_of = [tokens.take(equal[name].combine_chunks()) for name in names]
                joined = pc.binary_join_element_wise(*texts_of, "", null_handling="skip")
                for found in pa.table(
                    [equal["part"], pa.array([lang] * len(equal)), joined, equal["count_all"]], ["part", "lang", "suffix", "n"]
                ).to_batches():
                    yield found

    return frugal(suffixes)


def frequent_prefixes(words: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, length, count) of each beginning that at least ``least`` of the rows share, by multikey quicksort.

    Each row of ``words`` is a sequence of word numbers, filled up with -1, that stands for ``n``
    equal ones; ``row`` is one that has the beginning.
    """
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        keys = words[rows, depth]
        pivot = keys[len(keys) // 2]
        for side in (keys < pivot, keys > pivot):
            others = rows[side]
            if len(others) and n[others].sum() >= least:
                waiting.append((others, depth))
        same = rows[keys == pivot]
        count = int(n[same].sum())
        if pivot >= 0 and count >= least:
            yield int(same[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                waiting.append((same, depth + 1))


def _sorted_part(least: int, names_of_words: Names):
    def count(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        spaced = pc.replace_substring(part["suffix"].combine_chunks(), "\t", " \t")
        release_memory()  # of the part before
        split = pc.split_pattern(pc.utf8_slice_codeunits(spaced, 1), " ")
        encoded = split.flatten().dictionary_encode()
        sizes = pc.list_value_length(split).to_numpy()
        row = np.repeat(np.arange(len(split)), sizes)
        words = np.full((len(split), LONGEST + 1), -1, np.int32)
        words[:, 0] = part["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        words[row, 1 + np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)] = encoded.indices.to_numpy()
        enough = least if key[0].as_py() > 0 else 1
        found = [f for f in frequent_prefixes(words, part["n"].to_numpy(), enough) if f[1] > 2]
        rows, lengths, counts = (np.array(x, np.int64) for x in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
        langs = part["lang"].take(pa.array(rows))
        tokens = [encoded.dictionary.take(pa.array(words[r, 1:size])).to_pylist() for r, size in zip(rows, lengths, strict=True)]
        phrases = [names_of_words.back(lang, own) for lang, own in zip(langs.to_pylist(), tokens, strict=True)]
        return pa.table(
            [langs, pa.array(phrases, pa.string()), pa.array(lengths - 1, pa.int32()), pa.array(counts)],
            ["lang", "phrase", "size", "a"],
        )

    return count


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of words and phrases that occur ``a >= least`` times, and (lang, n) with the number of words."""
    lang = F.coalesce(F.col("lang"), F.lit("und")).alias("lang")
    texts = documents.select(lang, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(frugal(count_words_and_pairs), "lang string, word string, bucket int, n long"), "word-counts")
    words = stored(counts.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("a")), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("a").alias("n")), "language-totals")
    pairs = counts.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    routes = Routes(pairs["bucket"].to_numpy(), pairs["n"].to_numpy())
    frequent = words.where(F.col("a") >= least)
    common = frequent.orderBy(F.desc("a"), "lang", "word").limit(SHORT).select("lang", "word").toArrow()
    names = Names(common, complete=frequent.count() <= SHORT)
    found = []
    for turn in range(TURNS):
        suffixes = texts.mapInArrow(_routed_suffixes(routes, names, turn), "part long, lang string, suffix string, n long")
        phrases = suffixes.groupBy("part").applyInArrow(_sorted_part(least, names), "lang string, phrase string, size int, a long")
        found.append(stored(phrases, "phrases"))
    phrases = functools.reduce(DataFrame.union, found).groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))
    single = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "a")
    return stored(phrases.union(single).where(F.col("a") >= least), "frequent-phrases"), totals


def scored_phrases(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, n, score) for each phrase of two words or more, at its weakest cut.

    ``l`` and ``r`` count the two sides of the cut, and the score is floor(1000 a n / (l r)).
    """
    cuts = frequent.where("size > 1").select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    sides = frequent.select("lang", "phrase", "a")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(sides.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    exact = "decimal(19,0)"
    score = f"1000BD * cast(a as {exact}) * cast(n as {exact}) div (cast(l as {exact}) * cast(r as {exact}))"
    cuts = cuts.join(totals, "lang").withColumn("score", F.expr(score))
    weakest = cuts.groupBy("lang", "phrase", "size", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def without_parts(phrases: DataFrame, share: int = 100) -> DataFrame:
    """``phrases`` less those that lie inside a longer one with at least ``share`` percent of their occurrences."""
    inner = """explode(flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
        i -> array_join(slice(split(phrase, ' '), i, m), ' ')))))"""
    longer = phrases.where("size > 2").select("lang", "a", F.expr(inner).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    joined = phrases.join(longer, ["lang", "phrase"], "left")
    return joined.where(F.col("_longer").isNull() | (100 * F.col("_longer") < share * F.col("a"))).drop("_longer")


def collocations(documents: DataFrame, most: int = 2000, least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of two to five words in each language.

    Only A-Z are lower-cased. Phrases don't cross line ends or the signs ``. , ; : ! ?``. Null texts are
    empty, a null language is ``und``, repeated rows count again, and texts without frequent phrases give no row.
    """
    frequent, totals = frequent_phrases(documents, least)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = without_parts(scored_phrases(frequent, totals)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
