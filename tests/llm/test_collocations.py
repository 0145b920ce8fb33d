import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adfunnel.llm import collocations as c


def by_hand(rows, least, most):
    """The same figures by counting every phrase of every text."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    counts = {key: a for key, a in counts.items() if a >= least}
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found[lang, phrase] = (a, left, right, totals[lang], score)
    dropped = {
        (lang, phrase[i:j])
        for (lang, phrase), row in found.items()
        for i in range(len(phrase))
        for j in range(i + 2, len(phrase) + 1)
        if j - i < len(phrase) and row[0] >= found[lang, phrase[i:j]][0]
    }
    out = []
    for lang in {key[0] for key in found}:
        own = [(-row[4], -row[0], " ".join(phrase).encode(), row) for (of, phrase), row in found.items() if of == lang and (of, phrase) not in dropped]
        out += [(lang, rank, text.decode(), *row) for rank, (_, _, text, row) in enumerate(sorted(own)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with phrases that recur, odd signs and one long text."""
    draw = random.Random(5)
    phrases = ["New York City hall", "straße am See", "a a a a a a a", "été,\tplage", "x\x00y z", "日本 語", "one. two", "end\nof line"]
    rows = [(draw.choice(["en", "de", None, "und"]), " ".join(draw.choice([*phrases, "the", "of", f"w{draw.randrange(60)}"]) for _ in range(draw.randrange(40)))) for _ in range(300)]
    return [*rows, ("en", None), (None, ""), ("de", " \t\n"), ("en", "long words here " * 3000), *rows[:40]]


@pytest.mark.parametrize(("split", "short"), [(4_000_000, 1 << 20), (50, 1 << 20), (4_000_000, 20)])
def test_equals_a_count_by_hand(spark, texts, monkeypatch, split, short):
    monkeypatch.setattr(c, "SPLIT", split)
    monkeypatch.setattr(c, "SHORT", short)
    monkeypatch.setattr(c, "PART", 500)
    docs = spark.createDataFrame(texts, "lang string, text string").withColumns({"n": F.lit(1), "part": F.lit("x"), "word": F.lit(2)})
    got = sorted(map(tuple, c.collocations(docs, most=40, least=7).collect()))
    assert got == by_hand(texts, 7, 40) and len(got) > 60


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r, n = 10**13 + 7, 10**13 + 9, 10**13 + 11, 10**15 + 1
    frequent = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r)], "lang string, phrase string, size int, a long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert c.scored_phrases(frequent, totals).first().score == 1000 * a * n // (l * r)


def test_short_names_are_told_apart():
    numbers = [*range(20_000), 830_583, 830_584, 900_000]
    names = [c._short_name(i) for i in numbers]
    assert len(set(names)) == len(names) and [c.Names.number(n) for n in names] == numbers


def test_quicksort_counts_beginnings():
    draw = np.random.default_rng(3)
    words, n = draw.integers(0, 4, (500, 4)), draw.integers(1, 3, 500)
    words[draw.random(500) < 0.2, 2:] = -1
    want = Counter()
    for row, times in zip(words.tolist(), n.tolist()):
        size = row.index(-1) if -1 in row else 4
        want.update({tuple(row[:k]): times for k in range(1, size + 1)})
    got = {tuple(words[row, :size].tolist()): count for row, size, count in c.frequent_prefixes(words, n, 9)}
    assert got == {key: count for key, count in want.items() if count >= 9}


def test_each_turn_routes_its_own_share_of_the_suffixes():
    draw = random.Random(7)
    text = " ".join(f"w{draw.randrange(300)}" for _ in range(5000))  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], ["lang", "text"])
    routes = c.Routes(np.zeros(0, np.int64), np.zeros(0, np.int64))
    names = c.Names(pa.table({"lang": pa.array([], pa.string()), "word": pa.array([], pa.string())}), complete=False)
    turns = [[r for found in c._routed_suffixes(routes, names, t)(iter([batch])) for r in found.to_pylist()] for t in range(c.TURNS)]
    sizes = [sum(r["n"] for r in rows) for rows in turns]
    assert sum(sizes) == 4999 and max(sizes) < 4999 / c.TURNS * 1.2
    pairs = [{tuple(r["suffix"].split()[:2]) for r in rows} for rows in turns]
    assert sum(map(len, pairs)) == len(set.union(*pairs))  # equal pairs meet in one turn


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
