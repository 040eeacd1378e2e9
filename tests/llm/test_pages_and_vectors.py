"""Page texts, web archives and vector search on small rows made up for the tests."""

import numpy as np

from pyspark.sql import functions as F

from teleflow.llm import html_text, nearest_vectors, warc
from teleflow.llm.labelled_pages import MAIN_TEXT, labelled_pages
from teleflow.session import scratch_path

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav>
<div class="cookie-notice">We use cookies here.</div>
<article><h1>A &amp; B</h1><p>First  block with<br>a <b>bold</b> word.<p>Second block of the text.</p></article>
<div class="comments"><p>A reader wrote this.</p></div><footer>&copy; Site</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", PAGE)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A & B\n\nFirst block with a bold word.\n\nSecond block of the text."
    assert [row["text"] for row in found] == [text, "", "", text]
    assert found[0]["n_chars"] == len(text)


def test_page_text_in_common_layouts(spark):
    story = "<h1>The title</h1><p>First block with a few words.</p><p>Second block of the text.</p>"
    text = "The title\n\nFirst block with a few words.\n\nSecond block of the text."
    menu = '<ul class="menu"><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul>'
    comments = '<div class="comments"><p>A reader wrote this.</p></div>'
    article = f"{menu}<article>{story}</article>{comments}"
    plain = f'{menu}<div class="content">{story}</div>{comments}'
    layouts = [
        f'<body class="{names}">{body}</body>'
        for names in ("single comments-open", "has-sidebar", "with-ads cookie-notice-on")
        for body in (article, plain)
    ]
    for body in (article, plain):
        layouts += [
            f'<body><form id="aspnetForm" method="post" action="/a">{body}</form></body>',
            f'<body><form><div class="page">{body}</div></form></body>',
            f'<body><div class="site has-sidebar comments-open">{body}</div></body>',
        ]
    rows = [(i, None, page) for i, page in enumerate(layouts)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row["page_id"]: row["text"] for row in html_text.extract_text(table).collect()}
    assert found == dict.fromkeys(range(len(layouts)), text)
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_hidden_elements_end_where_they_should():
    def texts(markup):
        return [text for text, _, _ in html_text.page_blocks(f"<p>one</p>{markup}<p>two</p><p>three</p>")]

    for markup in (
        "<video-player src='a'>", "<svg-icon></svg-icon>", "<button-group>", '<svg class="i"/>', "<svg/>", "<MATH a=b />"
    ):
        assert texts(markup) == ["one", "two", "three"], markup
    for markup in ("<svg a='/'><text>x</text></svg>", "<svg a=b/>x</svg>", "<video\nsrc=a>x</video>", "<button>x</button>"):
        assert texts(markup) == ["one", "two", "three"], markup
    assert texts("<script>") == ["one"]


def test_page_model_on_pages_it_has_not_seen():
    model, right, total = html_text.page_model(), 0, 0
    for page in labelled_pages(200, seed=99):
        blocks = html_text.page_blocks(page)
        expected = "\n\n".join(text.replace(MAIN_TEXT, "") for text, _, _ in blocks if MAIN_TEXT in text)
        right += html_text.main_text(page.replace(MAIN_TEXT, ""), model, {}) == expected
        total += 1
    assert right >= 0.85 * total


def test_archives_round_trip(spark):
    pages = [(i, f"http://h/{i} x", f"<p>{i % 40}</p>" * 50) for i in range(200)]
    pages += [(300, None, None), (301, "u\r\nv", ""), (302, "u", "é" * 300), (302, "u", "é" * 300), (None, "u", "<p>7</p>" * 50)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = scratch_path(spark, "test-archives")
    warc.write_archives(warc.archive_rows(table), path)
    found = warc.read_archives(spark, path).collect()
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    expected = sorted((str(i), len((h or "").encode()), first[h or ""]) for i, _, h in pages)
    stored = [r["page_id"] if r["record_type"] == "response" else r["refers_to"] for r in found]
    assert sorted((str(r["page_id"]), r["payload_bytes"], s) for r, s in zip(found, stored)) == expected
    assert sum(r["record_type"] == "response" for r in found) == len(first)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.archive_rows(empty), path + "-empty")
    assert warc.read_archives(spark, path + "-empty").count() == 0


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((3_000, 32)).astype(np.float32)
    vectors[5:15] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(5_000, None), (5_050, [0.0] * 32), (5_100, [float("nan")] * 32), (5_150, [None] * 32), (5_200, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    usable = nearest_vectors.usable_vectors(table)
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors.nearest(usable, F.col("vec_id") % 50 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3_000, 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += len(set(np.argsort(-cosines)[:5].tolist()) & {found[query, rank] for rank in range(1, 6)})
    assert hits >= 0.9 * 5 * 60
    assert [found[0, rank] for rank in range(1, 6)] == [5, 6, 7, 8, 9]
    assert not {query for query, _ in found} & {5_000, 5_050, 5_100, 5_150, 5_200}
    assert nearest_vectors.nearest(usable.limit(0), F.lit(True)).count() == 0
