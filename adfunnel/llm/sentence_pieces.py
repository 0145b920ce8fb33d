"""Encode and decode documents with a SentencePiece model in the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser settings are
read from it and rebuilt as a tokenizer of the tokenizers library, which encodes batches
on several threads. Unigram models keep their scores; for BPE models the merges follow
from the scores. Everything is also encoded by the sentencepiece library, to prove that
the two agree.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from adfunnel.llm.shared import byte_groups, frugal, read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
UNIGRAM, BPE = 1, 2
UNKNOWN, BYTE = 2, 6  # types of pieces
CHUNK = 1 << 20  # bytes of texts encoded at once; a longer text is encoded alone


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message; a float is its four bytes."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = number(at)
        kind = tag & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield tag >> 3, value


class Model(NamedTuple):
    """What a SentencePiece model file says; the comments give the field numbers."""

    pieces: list[tuple[str, float, int]]  # 1: text (1), score (2), type (3)
    kind: int  # 2: model_type (3)
    byte_fallback: bool  # 2: byte_fallback (35)
    charsmap: bytes  # 3: precompiled_charsmap (2)
    dummy_prefix: bool  # 3: add_dummy_prefix (3)
    squeeze_spaces: bool  # 3: remove_extra_whitespaces (4)


def parse_model(content: bytes) -> Model:
    pieces, trainer, normalizer = [], {}, {}
    for field, value in _fields(content):
        if field == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, 1)))
        elif field == 2:
            trainer = dict(_fields(value))
        elif field == 3:
            normalizer = dict(_fields(value))
    return Model(
        pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1))
    )


def build_tokenizer(model: Model) -> Tokenizer:
    """The model as a tokenizer for any text."""
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.kind == UNIGRAM:
        core = models.Unigram([piece[:2] for piece in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        ids = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        normal = {text: score for text, score, kind in model.pieces if kind not in (UNKNOWN, BYTE)}
        merges = []  # the piece with the higher score is merged first
        for text, score in normal.items():
            parts = [(text[:i], text[i:]) for i in range(1, len(text)) if text[:i] in normal and text[i:] in normal]
            merges += [(-score, ids[text], ids[a], ids[b], a, b) for a, b in parts]
        core = models.BPE(
            ids, [m[4:] for m in sorted(merges)], unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    strip = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip]
    )
    return tokenizer


Encoded = tuple[pa.ListArray, np.ndarray, np.ndarray]  # ids of each text, whether they decode to it, whether the libraries agree


class TextEncoder:
    """Encodes whole texts, once with each library."""

    def __init__(self, content: bytes, threads: int = 1):
        self.tokenizer = build_tokenizer(parse_model(content))
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.threads = threads

    def encode(self, texts: pa.Array) -> Encoded:
        texts = texts.to_pylist()
        ids = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        known = self.reference.encode(texts, num_threads=self.threads)
        same = lambda a, b: np.array([x == y for x, y in zip(a, b, strict=True)], bool)
        return pa.array(ids, pa.list_(pa.int32())), same(back, texts), same(ids, known)


def _runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut before each space that follows another character; text i has the pieces bounds[i] to bounds[i + 1]."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
    space = data == ord(" ")
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[ends[:-1][ends[:-1] < ends[-1]]] = True
    places = np.flatnonzero(start)
    pieces = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(np.append(places, len(data))), pa.py_buffer(data))
    return pieces.dictionary_encode(), np.searchsorted(places, ends)


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    This is for models whose normaliser only turns spaces into the marker, and where no piece runs on from one
    word into the next. A text's ids are then those of its words one after the other, and the same
    holds for decoding, so it is enough to encode each word once with each library.
    """

    REMEMBERED = 1 << 18
    WORDS = 1000  # encoded in one go by a thread
    NEW_WORDS = 8 * WORDS  # encoded together

    def __init__(self, content: bytes, threads: int = 1):
        self.prefix = parse_model(content).dummy_prefix
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.threads = threads
        self.core = build_tokenizer(parse_model(content))
        self.core.normalizer = None
        self.core.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        self.ids: dict[str, bytes] = {}  # as numbers of four bytes
        self.changed: set[str] = set()  # words that don't decode to themselves
        self.disputed: set[str] = set()  # words that the sentencepiece library encodes otherwise

    @staticmethod
    def fits(model: Model) -> bool:
        return not (model.charsmap or model.squeeze_spaces or any(SPACE in text.lstrip(SPACE) for text, _, _ in model.pieces))

    def remember(self, words: list[str]) -> None:
        """Encode new words, decode them again and compare the ids with the sentencepiece library's."""
        lists = [words[i : i + self.WORDS] for i in range(0, len(words), self.WORDS)]
        encoded = self.core.encode_batch_fast(lists, is_pretokenized=True, add_special_tokens=False)
        decoded = self.core.decode_batch([e.ids for e in encoded], skip_special_tokens=False)
        for own, e, back in zip(lists, encoded, decoded, strict=True):
            joined = "".join(own).replace(SPACE, " ")
            plain = [w.replace(SPACE, " ") for w in own]
            # The library puts the prefix before each word again.
            known = self.reference.encode([w[self.prefix :] for w in plain], num_threads=self.threads)
            if not all(known):  # a space alone
                known = [k or [self.reference.piece_to_id(w)] for w, k in zip(own, known, strict=True)]
            same = list(chain.from_iterable(known)) == e.ids
            sizes = known if same else [self.core.encode(w, add_special_tokens=False).ids for w in own]
            ends = np.cumsum([0, *map(len, sizes)])
            ids, ends = np.array(e.ids, np.int32).tobytes(), (4 * ends).tolist()
            self.ids.update(zip(own, [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)], strict=True))
            if joined != back:
                each = self.core.decode_batch([np.frombuffer(self.ids[w], np.int32).tolist() for w in own], skip_special_tokens=False)
                self.changed.update(w for w, text, again in zip(own, plain, each, strict=True) if text != again)
            if not same:
                self.disputed.update(w for w, k in zip(own, known, strict=True) if np.array(k, np.int32).tobytes() != self.ids[w])

    def encode(self, texts: pa.Array) -> Encoded:
        if len(self.ids) > self.REMEMBERED:
            for known in (self.ids, self.changed, self.disputed):
                known.clear()
        texts = texts.cast(pa.large_string())
        marked = pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False)  # the marker itself comes back as a space
        before = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " " if self.prefix else "").cast(pa.large_string())
        spaced = pc.binary_join_element_wise(before, pc.replace_substring(texts, SPACE, " "), pa.scalar("", pa.large_string()))
        runs, bounds = _runs(spaced)
        words = pc.replace_substring(runs.dictionary, " ", SPACE).to_pylist()
        new = [w for w in words if w not in self.ids]
        for i in range(0, len(new), self.NEW_WORDS):
            self.remember(new[i : i + self.NEW_WORDS])
        own = [self.ids[w] for w in words]
        ends = np.cumsum([0, *map(len, own)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(own), np.int32)))
        every = lists.take(runs.indices)
        ids = pa.ListArray.from_arrays(every.offsets.take(pa.array(bounds)), every.values)

        def without(odd: set[str]) -> np.ndarray:
            found = np.array([w in odd for w in words], bool)[runs.indices.to_numpy()] if odd else np.zeros(len(runs), bool)
            return np.diff(np.append(0, found.cumsum())[bounds]) == 0

        return ids, without(self.changed) & ~marked, without(self.disputed)


def encode_documents(documents: DataFrame, model_file: str, threads: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, n_tokens, decodes, agrees) for every document.

    ``decodes`` says whether decoding the ids gives the text back, ``agrees`` whether the
    sentencepiece library gives the same ids. Normalisation may change a text, which
    then doesn't decode to itself. Whole texts are encoded; null and empty ones have no
    ids, repeated rows are encoded alike, and an empty table gives an empty one. The model file is read here and travels with the job.
    """
    content = Path(model_file).read_bytes()
    kind = WordEncoder if WordEncoder.fits(parse_model(content)) else TextEncoder
    key_type = documents.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        encoder = kind(content, threads)
        names = [key, "ids", "n_tokens", "decodes", "agrees"]
        for batch in batches:
            for start, end in byte_groups(batch.column(1), CHUNK):
                part = batch.slice(start, end - start)
                ids, decodes, agrees = encoder.encode(part.column(1).fill_null(""))
                columns = [part.column(0), ids, pc.list_value_length(ids), pa.array(decodes), pa.array(agrees)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(key, text).mapInArrow(
        frugal(encode), f"`{key}` {key_type}, ids array<int>, n_tokens int, decodes boolean, agrees boolean"
    )


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The texts of a column of piece ids; null for null."""
    content = Path(model_file).read_bytes()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = build_tokenizer(parse_model(content))
        for rows in batches:
            texts = [None if own is None else tokenizer.decode(list(own), skip_special_tokens=False) for own in rows]
            yield pd.Series(texts, dtype=object)

    return decode(ids)


def default_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.path.join(folder, MODEL_FILE)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_documents(read_table(spark, folder, "documents"), default_model_file())
