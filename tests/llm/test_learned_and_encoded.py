"""Scores on held-out documents, and token ids against the reference library."""

import os
import struct

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from adfunnel.llm import sentence_pieces
from adfunnel.llm.quality_ranking import FEATURES, fit_ranking, score_quality, value_at
from adfunnel.llm.sentence_pieces import decode_pieces, default_model_file, encode_documents
from adfunnel.llm.toxicity import Restorer, character_model, labelled_texts, score_toxicity


@pytest.mark.parametrize(("score", "label", "least"), [(score_quality, "quality", 0.95), (score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf001, score, label, least):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score(spark.read.parquet(f"{sf001}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(a == b for a, b in rows) / len(rows) >= least


def test_the_ranking_learns_from_every_labelled_document(spark):
    """30,000 documents, made up for the test, that differ in one feature only; nine in ten are good."""
    values = [F.when(F.lit(i == 0), F.col("id") / 30_000).otherwise(0.5) for i in range(len(FEATURES))]
    labelled = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.array(*values).alias("features"), (F.col("id") >= 3000).cast("int").alias("label")
    )
    ranking = fit_ranking(labelled)
    line = ranking.mean[0] + ranking.cut / ranking.weights[0] * ranking.deviation[0]
    assert abs(line * 30_000 - 2999.5) < 0.01  # right between the last bad one and the first good one


def test_value_at_a_place(spark):
    numbers = spark.createDataFrame([(x,) for x in (-5.0, 1.0, 1.0, 2.5, 1000.0)], "x double")
    assert [round(value_at(numbers, "x", i), 4) for i in range(5)] == [-5.0, 1.0, 1.0, 2.5, 1000.0]


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_without_labels_or_texts(spark, documents, score, label):
    labels = spark.createDataFrame([(0, None)], f"doc_id long, {label} int")
    rows = score(documents(None, "", "some text"), labels).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def test_labels_go_to_the_texts(spark, documents, join_plan):
    labels = spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, label int")
    rows = labelled_texts(documents("a", "b", "c"), labels, 2)
    assert sorted(map(tuple, rows.collect())) == [("a", 1), ("c", 0)]
    assert "BroadcastHashJoin" in join_plan(rows)


def test_disguised_words_are_restored(documents):
    # Made up for the test.
    plain = "the idiot and the clown were stupid, an ass is an ass; all good books tell of hills and wood "
    restorer = Restorer(character_model(documents(*[plain * 20] * 5)))
    for disguised, word in {"!diot": "idiot", "(lown": "clown", "a$$": "ass", "stuupid": "stupid", "i d 1 0 t": "idiot"}.items():
        assert word in restorer.marks(f"the {disguised} and"), disguised
    assert {"good", "books", "tell", "clown"} <= restorer.marks("good books tell (clown)!")


def test_plain_words_are_neither_restored_nor_remembered(documents):
    restorer = Restorer(character_model(documents("plain words stand here")))
    marks = restorer.marks("Plain words stand here, one st4nds out")  # made up for the test
    assert {"plain", "words", "word-", "here", "one", "stands", "stan-"} <= marks
    assert restorer.words_of.cache_info().misses == 2  # "here," and "st4nds"


def test_insults_count_that_clean_documents_mention_too(spark):
    # Made up for the test: one in ninety clean documents has the word, one in three toxic ones.
    texts = [(i, "you idiot" if i % 3 == 0 else "you there", 1) for i in range(300)]
    texts += [(i, "the idiot of the novel" if i % 90 == 0 else "a novel", 0) for i in range(300, 3000)]
    rows = spark.createDataFrame([*texts, (9999, "what an idiot", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.predicted for r in score_toxicity(rows.drop("toxic"), rows.drop("text")).where("doc_id in (9999, 301)").collect()}
    assert scores == {9999: 1, 301: 0}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_ids_match_the_reference_and_decode(documents):
    texts = ["", None, " a  b ", "日本語 🙂\n\tx", "<s> <0x41>", "word " * 5000]
    encoded = encode_documents(documents(*texts), default_model_file())
    known = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    rows = encoded.withColumn("back", decode_pieces(encoded["ids"], default_model_file())).collect()
    assert {r.doc_id: (r.ids, r.back, r.agrees) for r in rows} == {i: (known.encode(t or ""), t or "", True) for i, t in enumerate(texts)}


def message(*fields):
    """A protobuf message of (number, value) pairs."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += bytes([number << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            out += varint(number << 3) + varint(value)
        else:
            out += varint(number << 3 | 2) + varint(len(value)) + value
    return out


def varint(value):
    return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + varint(value >> 7)


def unigram_model(squeeze):
    """A small model made up for the test, without or with squeezed spaces."""
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), *[(c, -4.0, 1) for c in "abc"], ("▁ab", -2.0, 1), ("bc", -2.5, 1), ("a▁b", -1.0, 1)]
    pieces = [(1, message((1, text.encode()), (2, score), (3, kind))) for text, score, kind in pieces]
    return message(*pieces, (2, message((3, 1))), (3, message((3, 1), (4, squeeze))))


@pytest.mark.parametrize("squeeze", [0, 1])
def test_whole_texts_are_compared_where_the_normaliser_matters(documents, tmp_path, monkeypatch, squeeze):
    file = tmp_path / "m.model"
    file.write_bytes(unigram_model(squeeze))
    texts = ["ab  abc", "a b", " c", "", None, "abcd"]
    known = sentencepiece.SentencePieceProcessor(model_file=str(file))
    rows = encode_documents(documents(*texts), str(file)).collect()
    assert {r.doc_id: (r.ids, r.agrees) for r in rows} == {i: (known.encode(t or ""), True) for i, t in enumerate(texts)}
    right = sentence_pieces.parse_model
    monkeypatch.setattr(sentence_pieces, "parse_model", lambda content: right(content)._replace(squeeze_spaces=not squeeze))
    encoder = sentence_pieces.TextEncoder(file.read_bytes())
    assert encoder.encode(pa.array(["ab  abc", "a b"]))[2].tolist() == [False, True]
