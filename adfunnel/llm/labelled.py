"""Labelled documents to learn from, apart from those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document serves only to test what was learned: CRC-32 of its id as text, by fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of all labelled documents that aren't held out, each id once."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    return usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
