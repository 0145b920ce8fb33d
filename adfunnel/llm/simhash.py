"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints of 64 bits that differ in t bits differ in at most one bit in one of
t // 2 + 1 equal parts. The anchors of a part are the words of a Hamming code: every
value lies within one bit of exactly one anchor (the covering radius is 1), so values
one bit apart both lie within two bits of the anchor next to either of them. Each
fingerprint therefore goes to its own anchor and, as a partner, to the sixteen within
radius plus one bit, and is compared only with those that it meets there. No link is
missed, and in a part of 32 bits there are 2^26 anchors to spread over.

Equal fingerprints are folded into one before that. A group of near copies then has
at most as many links for each fingerprint as there are fingerprints within t bits,
however many documents it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.components import component_labels
from adfunnel.llm.shared import frugal, read_table, stored

SEED = 42
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """SimHash of a text's word shingles as an unsigned number of 64 bits; 0 without words.

    Words are separated by ASCII white space and A-Z count as lower case. A shingle's
    hash is the XXH64 of its words joined by spaces; shorter texts are one shingle.
    A bit is set if it is set in more than half of the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[width:], strict=False)]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    @frugal
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return simhash(text.cast("binary"))


def anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For values of ``bits`` = 2^r - 1 bits: the anchor next to each, and up to (bits + 1) / 2 within two bits.

    The second array has a row for each value; places without an anchor hold -1.
    """
    # The syndrome is the position of the bit, counted from 1, that makes the value a code word.
    syndrome = np.zeros_like(values)
    for position in range(1, bits + 1):
        syndrome ^= np.where(values >> (position - 1) & 1, position, 0)
    flip = lambda position: np.where(position > 0, np.int64(1) << np.maximum(position - 1, 0), 0)
    # Flipping two bits gives a code word if the exclusive or of their positions is the syndrome.
    first = np.arange(bits + 1)
    second = first ^ syndrome[:, None]
    rows, columns = np.nonzero(first < second)
    near = np.full((len(values), (bits + 1) // 2), -1)
    near[:, 0] = values  # a code word has no other within two bits
    wrong = syndrome != 0
    near[wrong] = (values[rows] ^ flip(columns) ^ flip(second[rows, columns])).reshape(-1, near.shape[1])
    return values ^ flip(syndrome), near


def _at_anchors(max_bits: int, own: bool):
    """Rows (anchor, id, fingerprint) for each fingerprint's own anchors, or for all in reach."""
    parts = max_bits // 2 + 1
    bits = (1 << ((64 // parts + 1).bit_length() - 1)) - 1  # the longest Hamming code that fits

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy() for c in ("id", "fingerprint"))
            for part in range(parts):
                piece = (prints.view(np.uint64) >> np.uint64(part * (64 // parts))).view(np.int64) & ((1 << bits) - 1)
                at, near = anchors(piece, bits)
                at = at[:, None] if own else near
                row, _ = np.nonzero(at >= 0)
                # The part goes into the key.
                key = at[at >= 0] * parts + part
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, ids[row], prints[row])], ["at", "id", "print"])

    return frugal(replicate)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` holds (id, fingerprint), each fingerprint once. A pair can come twice.
    """
    if not 0 <= max_bits < 16:
        raise ValueError("max_bits must lie between 0 and 15")
    schema = "at long, id long, print long"
    left = prints.mapInArrow(_at_anchors(max_bits, own=True), schema).toDF("at", "a", "fa")
    right = prints.mapInArrow(_at_anchors(max_bits, own=False), schema).toDF("at", "b", "fb")
    differ = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    # Either can be the one at its own anchor, so one order is enough. Spark judges both sides by the size of
    # ``prints``, a fraction of theirs, and would send millions of rows through the driver to broadcast one.
    return left.hint("merge").join(right, "at").where((F.col("fa") < F.col("fb")) & (differ <= max_bits)).select("a", "b")


def near_duplicates(
    documents: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) for every document.

    Documents link where their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest key that can be reached over links, the document's
    own included. Texts without words, null ones included, have the fingerprint 0 and
    link like any other. A row with a null key takes the component of its fingerprint.
    Repeated keys give repeated rows. ``fingerprint`` is a signed long.
    """
    prints = documents.select(F.col(key).alias("id"), fingerprints(F.col(text), words_per_shingle).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    labels = component_labels(close_pairs(distinct.where("id is not null"), max_bits))
    groups = distinct.join(labels, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("label", "id").alias("component_id")
    )
    groups = stored(groups, "components")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, from three-word shingles and up to three bits."""
    groups = near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
