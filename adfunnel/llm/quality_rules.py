"""Drop documents that break simple rules on their text, cheapest useful rule first.

A document is out as soon as one rule rejects it, so the order of the rules changes the
work and not the verdict. Each rule is tried on a sample of the documents to learn what
it costs and how many it rejects; the cascade then asks the rules by rejections per
second. In Spark the cascade is one CASE expression, which evaluates a rule only where all
rules before it passed.

Null texts are empty, and an empty text has too few words. Long texts are judged whole. Repeated rows are judged alike,
an empty table gives an empty one, and other columns stay as they are.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words
SAMPLE = 2_000  # documents, about
LEAST_SECONDS = 0.001  # shorter times can't be told apart


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that the text has at least twice.

    Windows are compared by 64-bit hash; in a text of a million words the chance of a
    mistake is below one in ten million.
    """

    def of_windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        places = _let(ordered, lambda o: F.transform(_with_equal_neighbour(o), lambda w: w["place"]))
        return _let(F.sort_array(places), _union_size)

    hashes = _let(F.transform(words, lambda word: F.xxhash64(word)), of_windows)
    found = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def _with_equal_neighbour(ordered: Column) -> Column:
    def equal(window: Column, i: Column) -> Column:
        return (F.get(ordered, i - 1)["hash"] == window["hash"]) | (F.get(ordered, i + 1)["hash"] == window["hash"])

    return F.filter(ordered, equal)


def _union_size(places: Column) -> Column:
    """Words in the windows that start at ``places``, which ascend; overlaps count once."""
    own = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.get(places, i + 1) - p))
    return F.aggregate(own, F.lit(0), lambda total, n: total + n)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


#: What rules may ask about a text and its words.
FIGURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.char_length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit(SYMBOLS)),
    "n_dup_lines": lambda text, words: _let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
    "n_repeat_words": lambda text, words: repeated_words(words),
    "n_lines": lambda text, words: F.size(_lines(text)),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_letters": lambda text, words: F.regexp_count(text, F.lit(r"\p{L}+")),
    "n_cut_lines": lambda text, words: F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)[\x20\x09\x0D]*$")),
    "n_bullets": lambda text, words: F.regexp_count(text, F.lit(r"(?m)^[\x20\x09]*[•‣◦*-][\x20\x09]")),
}


def figure(name: str) -> Column:
    """One of the figures, for rows from :func:`with_figures`."""
    return FIGURES[name](F.col("_text"), F.col("_words")).cast("long")


Figure = Callable[[str], Column]

#: A document is rejected where one of these holds. Common limits for web text, with none on the
#: length of words, since some scripts write without spaces.
RULES: dict[str, Callable[[Figure], Column]] = {
    "few words": lambda f: f("n_words") < 10,
    "repeated phrases": lambda f: 100 * f("n_repeat_words") > 20 * f("n_words"),
    "symbols": lambda f: 10 * f("n_symbols") > f("n_words"),
    "repeated lines": lambda f: 10 * f("n_dup_lines") > 3 * f("n_lines"),
    "capitals": lambda f: 2 * f("n_capitals") > f("word_chars"),
    "few words with letters": lambda f: 10 * f("n_letters") < 8 * f("n_words"),
    "cut lines": lambda f: 10 * f("n_cut_lines") > 3 * f("n_lines"),
    "bullets": lambda f: 10 * f("n_bullets") > 9 * f("n_lines"),
}


def with_figures(documents: DataFrame, figures: Iterable[str] = ()) -> DataFrame:
    """``documents`` with the text to judge in ``_text``, its words in ``_words``, and the named figures."""
    read = documents.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    read = read.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    return read.withColumns({name: figure(name) for name in figures})


def rule_order(sample: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """Names of the rules by rejections per second on ``sample``, most first."""

    def seconds_and_rejected(condition: Column) -> tuple[float, int]:
        job = sample.select(F.count_if(condition))
        times = []
        for _ in range(2):  # the first run also compiles
            start = time.perf_counter()
            rejected = job.first()[0]
            times.append(time.perf_counter() - start)
        return min(times), rejected

    nothing, _ = seconds_and_rejected(F.col("_text").isNull())
    gain = {}
    for name, condition in conditions.items():
        seconds, rejected = seconds_and_rejected(condition)
        gain[name] = rejected / max(seconds - nothing, LEAST_SECONDS)
    return sorted(conditions, key=lambda name: -gain[name])


def rejected_by(documents: DataFrame, figures: Iterable[str] = (), rules: dict[str, Callable[[Figure], Column]] = RULES,
                sample: int = SAMPLE) -> DataFrame:
    """``documents`` with ``rejected_by``: the first rule to reject the document, null if all let it pass.

    Which of several rules is named depends on their order, and so on the times measured; whether
    one is named does not. ``figures`` are wanted as columns, too; every document then gets them,
    while the others are worked out only where a rule needs them.
    """
    figures = list(figures)
    conditions = {name: rule(lambda f: F.col(f) if f in figures else figure(f)) for name, rule in rules.items()}
    share = min(1.0, sample / max(1, documents.count()))
    tried = stored(with_figures(documents.select("text").sample(share, seed=1), figures), "sampled-documents")
    first, *others = rule_order(tried, conditions)
    verdict = F.when(conditions[first], first)
    for name in others:
        verdict = verdict.when(conditions[name], name)
    return with_figures(documents, figures).withColumn("rejected_by", verdict).drop("_text", "_words")


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures on every document's text, and whether the rules keep it."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = rejected_by(read_table(spark, folder, "documents").select("doc_id", "text"), figures)
    failed = RULES["few words"](F.col) | RULES["repeated phrases"](F.col)
    return judged.select("doc_id", *figures, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
