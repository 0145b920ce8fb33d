"""Clean a corpus for language-model training, from raw documents to token ids.

Each stage reads what the stage before it kept, as a table of its own in the shared
folder, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.contamination import contained_items, words_of
from adfunnel.llm.quality_ranking import score_quality
from adfunnel.llm.repeats import remove_repeats
from adfunnel.llm.sentence_pieces import default_model_file, encode_documents
from adfunnel.llm.shared import numbered, read_table, stored, with_keys
from adfunnel.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows, row = numbered(docs, from_files=True)
    rejected = score_quality(rows, read_table(spark, sf_dir, "labels"), [row]).where("predicted = 0")
    return with_keys(rows, stored(rejected.select(row), "rejected"), row, there=False).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates keep one row, that with the smallest id.

    A document that was delivered twice under its id is kept once, too.
    """
    rows, row = numbered(docs, from_files=True)
    groups = near_duplicates(rows, words_per_shingle=3, max_bits=3, key=row).join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    kept = stored(groups.groupBy("component_id").agg(first).select(f"first.{row}"), "kept")
    return with_keys(rows, kept, row).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; characters cut in half go too.

    Documents stay even if nothing is left of their text. The result is stored, so that
    Python workers get few texts at once.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = remove_repeats(docs, carried=others, from_files=True, as_text=True)
    kept = kept.withColumn("n_chars", F.char_length("text").cast("long"))
    return stored(kept.select(*docs.columns), "repeated-passages")


#: Shorter benchmark items, such as a single "Yes", occur in most documents by chance.
LEAST_ITEM_WORDS = 5


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of five words or more."""
    rows, row = numbered(docs, from_files=True)
    items = read_table(spark, sf_dir, "benchmark").where(F.size(words_of(F.col("text"))) >= LEAST_ITEM_WORDS)
    leaks = contained_items(rows, items, key=row)
    return with_keys(rows, stored(leaks.select(row), "leaks"), row, there=False).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, stored for the same reason as in :func:`cut_repeats`."""
    return stored(encode_documents(docs, default_model_file()), "token-ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("token ids", encode),
]
#: Stages that store their results themselves.
STORING = (cut_repeats, encode)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if stage not in STORING:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
