import re
from collections import Counter

from pyspark.sql import functions as F

from adfunnel.llm.quality_rules import RULES, figure, rejected_by, rule_order, with_figures

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Made up for the tests, corrupted texts among them.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "a a a a a a a a",
    "x y z v w q x y z v w r x y z v w",
    "the river\nthe river\n \n\nthe river \nan end\x85with no break",
    "# * $ % & | < > plain",
    "ÄÖÜ straße été 日本語の文章\r\nnext\x0bline\x0cpage",
    "Every morning the ferry leaves the harbour at six and returns before noon with letters and bread.",
    "word " * 3000 + "end",
    " ".join(f"w{i % 1700}" for i in range(4000)),
]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_figures_equal_a_count_by_hand(documents):
    rows = with_figures(documents(*TEXTS), FIGURES).orderBy("doc_id").select(*FIGURES).collect()
    assert [tuple(r) for r in rows] == [by_hand(t) for t in TEXTS]


def test_a_document_is_kept_if_no_rule_rejects_it(documents):
    docs = documents(*TEXTS)
    broken = F.array_compact(F.array(*[F.when(rule(figure), name) for name, rule in RULES.items()]))
    want = {r.doc_id: r.broken for r in with_figures(docs).select("doc_id", broken.alias("broken")).collect()}
    judged = rejected_by(docs, ["n_words"])
    assert set(docs.columns) < set(judged.columns)
    got = {r.doc_id: r.rejected_by for r in judged.collect()}
    assert got.keys() == want.keys()
    assert all(got[d] in want[d] if want[d] else got[d] is None for d in got)
    assert got[10] is None and got[11] and got[8]


def test_rules_that_reject_nothing_come_last(documents):
    tried = with_figures(documents(*["some text"] * 50))
    order = rule_order(tried, {"none": F.col("_text") == "", "all": F.size("_words") == 2})
    assert order == ["all", "none"]


def test_empty_table_and_repeated_rows(documents):
    assert rejected_by(documents("x").where("false")).count() == 0
    docs = documents("a b c")
    assert rejected_by(docs.union(docs)).count() == 2
