"""Page operators and vector search on rows made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adfunnel.llm.html_text import extract_text, main_text
from adfunnel.llm.topk_search import exact_top_k, fixed_point
from adfunnel.llm.url_filter import SECTION_RULES, judge_urls
from adfunnel.llm.warc import assemble_captures, page_captures, read_records, write_archives


def test_longest_rule_decides(spark):
    expected = {
        "https://A.Example.COM/en/1": "example.com/en/", "http://www.example.com/en/?q": "www.example.com/en/",
        "http://x.com/": "com/", "http://x.com": None, "http://a.net/es/x": "net/es/", "http://a.net/esx": None,
        "http://notexample.com/en/": "com/", "no scheme": None, None: None, "": None,
    }
    rows = spark.createDataFrame([(u,) for u in expected], "url string")
    assert {r.url: r.rule for r in judge_urls(rows, SECTION_RULES).collect()} == expected


def test_text_comes_from_the_container_that_a_host_agrees_on(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav><aside>side</aside>"
        "<div class='post p-12'><h1>Head &amp; tail</h1><p>First <b>bold</b>\n text<p>Second</div>"
        "<div class=comments><p>Reader says a lot, and more, and more than the article itself has to say</p></div>"
        "<script>var x = '</p>';</script><footer>foot</footer>"
    )
    rows = spark.createDataFrame([(i, "http://h.example/x", page) for i in range(3)] + [(3, None, None), (4, "", "")], "page_id int, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert texts == dict.fromkeys(range(3), "Head & tail First bold text Second") | {3: "", 4: ""}


def test_articles_in_parts_and_layout_classes(spark):
    parts = f"<h1>Head</h1><div class=lead>Lead</div><div class=content><p>{'Long text. ' * 30}</p></div>"
    side = "<div class=sidebar>Side</div>"
    pages = [
        f"<body><p>Stray</p><article>{parts}</article>{side}",
        f"<body class='no-sidebar'><article>{parts}</article>{side}",
        f"<body><div class='page has-sidebar'><div class=post>{parts}</div>{side}</div>",
    ]
    rows = spark.createDataFrame([(i, f"http://h{i}.example/", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    expected = "Head Lead " + " ".join(["Long text."] * 30)
    assert {r.page_id: r.text for r in extract_text(rows).collect()} == dict.fromkeys(range(3), expected)


@pytest.mark.parametrize(
    "page",
    ["a <b " * 200_000, "<div class=sidebar>x" * 50_000, "<a =' <! " * 100_000, "<section>" + "<div>" * 50_000 + "</p>" * 50_000, '<a x="' * 100_000],
    ids=["unclosed tags", "nested sidebars", "unclosed quotations", "stray end tags", "quotations in quotations"],
)
def test_time_grows_with_the_page(page):
    start = time.perf_counter()
    main_text(page, None)
    assert time.perf_counter() - start < 10


def test_stray_signs_lose_no_text():
    page = "<article><p>x <y it's ok</p><p>don't > stop</p><p title='a > b'>3 < 4 & 5</p></article>"
    assert main_text(page, None) == "x <y it's ok don't > stop 3 < 4 & 5"


def test_archives_round_trip(spark, scratch):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(1, "http://a/b", long), (2, None, long), (3, "http://a\r\n/", "short"), (4, "x", "short"), (5, "x", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/w", "2024-03-01T00:00:00Z")
    captures = {r.capture_id.split(":")[2]: r for r in assemble_captures(read_records(spark, f"{scratch}/w")).collect()}
    assert {k: (r.response.type, r.response.http_length, r.n_records) for k, r in captures.items()} == {
        "1": ("response", len(long.encode()), 3), "2": ("revisit", len(long.encode()), 3),
        "3": ("response", 5, 3), "4": ("response", 5, 3), "5": ("response", 0, 3),
    }
    assert captures["1"].response.payload.decode() == long
    assert captures["2"].response.refers_to == captures["1"].response.record_id


def test_every_page_is_a_capture_whatever_its_key(spark, scratch):
    long = "long enough to be stored once " * 9
    rows = [(1, "a", "one"), (1, "a", "other"), (1, "a", "other"), (None, "b", "none"), (None, "b", long), (2, "c", long), (2, "c", long)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    captures = page_captures(spark, scratch).collect()
    size = lambda r: (r[0] or 0, r[1], r[2])
    assert sorted((size((r.page_id, r.url, r.payload_bytes)) for r in captures)) == sorted(size((i, u, len(h))) for i, u, h in rows)
    assert sorted((r.page_id or 0, r.refers_to) for r in captures if r.record_type == "revisit") == [(0, 2), (2, 2)]


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 12)).round(1)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", fixed_point(F.col("v")).alias("vector"))
    got = sorted(map(tuple, exact_top_k(table, table.where("vec_id % 50 = 0"), 4).collect()))
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:4]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert got == expected
