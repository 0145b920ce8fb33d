"""Documents that contain test items of a benchmark.

An item counts as contained if a document has at least ``threshold`` of its distinct
shingles. Items are short and documents long, so their similarity is near zero either
way and containment has to be searched. Items are partitioned by size. In a partition
each item keeps as its MinHash sketch the m shingles with the smallest hashes, with m
one more than the shingles that the largest item of that partition may lack. A document
that contains the item then has at least one of the m, so looking the sketches up among
the documents' shingles finds every such document, and few others. The candidates are
verified by comparing the shingles themselves.

Items of fewer words than a shingle are one short shingle. Documents are shingled at the
lengths of these items too, so that a short item is found inside a long document.

Everything is DataFrame expressions. A document's shingles are only matched and never
shuffled as long as the sketches are small enough to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, stored, with_keys

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
WORD = rf"[{UNSPACED}&&[\p{{L}}\p{{N}}]]\p{{M}}*|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]+"


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without spaces each character is a word."""
    text = F.lower(text)
    spaced = F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")  # the same words where all is spaced, but faster
    return F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).otherwise(spaced)


def _shingles(words: str, make, k: int = WORDS_PER_SHINGLE) -> Column:
    """``make`` applied to every ``k`` words in a row; null if there are fewer."""
    word = F.col(words)
    places = F.sequence(F.lit(0), F.size(word) - k)
    return F.when(F.size(word) >= k, F.transform(places, lambda i: make(*[word[i + j] for j in range(k)])))


def _shingles_of_lengths(words: str, make, lengths: list[int]) -> Column:
    every = [_shingles(words, make, k) for k in lengths]
    return every[0] if len(every) == 1 else F.flatten(F.array_compact(F.array(*every)))


def sketch_size(n_shingles: Column, threshold: float) -> Column:
    """One more than the shingles that an item may lack in its partition, whose sizes share their power of two."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(n_shingles)) + 1) - 1
    return F.floor(largest * (1 - threshold) + 1e-9) + 1


def contained_items(
    documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, item_id, n_shared, n_shingles, containment) for each item that a document contains.

    ``items`` holds (item_id, text). Shingles are five words in lower case; punctuation
    doesn't count, and an item of fewer words is one shingle, contained wherever these words
    follow each other. Null and empty texts
    contain nothing and are contained nowhere. Repeated keys count as one
    document, repeated item ids as one item; null keys and ids take no part.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    joined = lambda *w: F.concat_ws(" ", *w)
    whole = F.when(F.size("words") > 0, F.array(F.array_join("words", " ")))
    item_words = items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
    parts = item_words.select("item_id", F.explode(F.coalesce(_shingles("words", joined), whole)).alias("shingle")).distinct()
    of_item = Window.partitionBy("item_id")
    parts = parts.withColumns({"hash": F.xxhash64("shingle"), "n_shingles": F.count("*").over(of_item)})
    parts = parts.withColumn("place", F.row_number().over(of_item.orderBy("hash", "shingle")))
    parts = stored(parts, "item-shingles")
    n_words = F.size(F.split("shingle", " ")).alias("n_words")
    lengths = sorted({WORDS_PER_SHINGLE, *(r.n_words for r in parts.select(n_words).distinct().collect())})
    sketches = parts.where(F.col("place") <= sketch_size(F.col("n_shingles"), threshold)).select("hash").distinct()
    sketches = stored(sketches, "item-sketches")

    documents = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), words_of(F.col(text)).alias("words"))
    hashed = documents.select("_key", F.explode(_shingles_of_lengths("words", lambda *w: F.xxhash64(joined(*w)), lengths)).alias("hash"))
    candidates = stored(hashed.join(sketches, "hash").select("_key").distinct(), "candidates")

    full = with_keys(documents, candidates, "_key").select("_key", F.explode(_shingles_of_lengths("words", joined, lengths)).alias("shingle"))
    shared = full.join(parts.select("item_id", "shingle", "n_shingles"), "shingle").distinct()
    counted = shared.groupBy("_key", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
    containment = F.col("n_shared") / F.col("n_shingles")
    found = counted.where(F.col("n_shared") >= F.ceil(F.col("n_shingles") * threshold - 1e-9))
    return found.select(F.col("_key").alias(key), "item_id", "n_shared", "n_shingles", containment.alias("containment"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
