"""Near duplicates, repeated passages and benchmark items against brute force. All texts are made up."""

import hashlib
import random
from collections import Counter

from adfunnel.llm.contamination import contained_items
from adfunnel.llm.repeats import remove_repeats
from adfunnel.llm.shared import numbered
from adfunnel.llm.simhash import close_pairs, fingerprint, near_duplicates
from corpus_pipeline import cut_repeats, keep_one_of_each_group

DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("abcdeé", k=DRAW.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


def test_near_duplicates_match_brute_force(documents):
    base = prose(200)
    texts = [base, base, base + " end", base.replace("a", "a", 1), prose(150), None, "", " \n", "one", "ONE", prose(3000)]
    texts += [f"{base} {w}" for w in WORDS[:30]]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(documents(*texts)).collect()}
    prints = [fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert near_duplicates(documents(*texts).limit(0)).count() == 0


def test_anchors_of_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.createDataFrame([(0, 0), (1, 7), (2, 15)], "id long, fingerprint long")
    pairs = close_pairs(prints, max_bits=3)
    assert {tuple(r) for r in pairs.collect()} == {(0, 1), (1, 2)}
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_removed_bytes_match_brute_force(documents):
    passage = prose(60)
    texts = [passage, prose(40) + passage + prose(40), prose(30) + passage[5:], None, "", "a" * 199, "b" * 200, "c" * 201, prose(90)]
    texts += [texts[1], passage[:220] + prose(50), passage[20:], prose(20_000) + passage[50:300]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for row in remove_repeats(documents(*texts)).collect():
        text = data[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone, strict=False))
        expected = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == expected, row.doc_id


def test_contained_items_need_four_fifths_of_their_shingles(spark, documents):
    item = [f"w{i}" for i in range(34)]  # 30 shingles, of which a changed word in the middle breaks five
    one, two = list(item), list(item)
    one[10], two[10], two[20] = "x", "x", "x"
    texts = [f"{prose(500)} {' '.join(x)} {prose(500)}" for x in (item, one, two)] + [None, "", "short text"]
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, "Short, text!"), (9, None), (10, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_shared for r in contained_items(documents(*texts), items).collect()}
    assert got == {(0, 7): 30, (1, 7): 25, (5, 8): 1}
    assert contained_items(documents(*texts), items.limit(0)).count() == 0


def test_rows_of_files_are_numbered_without_a_shuffle(spark, sf001, join_plan):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    rows, row = numbered(texts, from_files=True)
    assert rows.select(row).distinct().count() == texts.count()
    assert "Exchange hashpartitioning" not in join_plan(rows)


def test_null_and_repeated_ids_are_rows_of_their_own(spark):
    passage, own = prose(60), [prose(80) for _ in range(4)]
    rows = [(1, own[0]), (1, own[1] + passage), (None, own[2] + passage), (None, own[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.kept.decode()) for r in remove_repeats(docs).collect())
    assert got == sorted((i or 0, text.removesuffix(passage)) for i, text in rows)


def test_one_row_of_each_group_stays_whole(spark):
    twice, other, unnamed = prose(90), prose(90), prose(90)
    rows = [(1, twice, "a", 0), (1, twice, "a", 0), (2, twice, "b", 0), (3, other, "c", 0), (None, other, "d", 0)]
    rows += [(None, unnamed, "e", 0), (None, unnamed, "e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    kept = cut_repeats(spark, keep_one_of_each_group(spark, docs, ""), "")
    got = {(r.doc_id, r.text, r.source, r.n_chars) for r in kept.collect()}
    assert kept.count() == 3
    assert got == {(1, twice, "a", len(twice)), (3, other, "c", len(other)), (None, unnamed, "e", len(unnamed))}


def test_texts_are_cut_in_a_stored_step_and_between_characters(spark, join_plan):
    passage = prose(60)
    texts = ["é" * 3 + passage, "ũ" * 3 + passage]  # é and ũ have the same second byte, which is cut, too
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = cut_repeats(spark, docs, "")
    assert "Python" not in join_plan(kept) and "MapInArrow" not in join_plan(kept)
    assert {tuple(r) for r in kept.collect()} == {(0, "éé", 2), (1, "ũũ", 2)}


def test_short_items_are_found_in_long_documents(spark, documents):
    texts = [f"{prose(50)} What is {w}? {prose(50)}" for w in ("love", "lovely")] + ["我们今天问中国的首都是哪里呢。", "中国的首", "ประเทศไทยอยู่ที่ไหน", "is what love"]
    rows = [(1, "what is love"), (2, "Lovely!"), (3, "首都是哪里"), (4, "中国"), (5, "ไทย"), (6, "ไหม")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contained_items(documents(*texts), items).collect()}
    assert got == {(0, 1), (1, 2), (2, 3), (2, 4), (3, 4), (4, 5)}
