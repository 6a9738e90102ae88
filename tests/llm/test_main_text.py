"""Main text of pages in several layouts.  All pages are made up for the tests."""

import time

import pytest

from metricforge.llm import html_extraction
from metricforge.llm.html_extraction import main_text, page_report

SCHEMA = "page_id long, url string, html string, text string, n_chars int"
STORY = "<h1>The harbour</h1><p>Boats came in <em>early</em> this morning &amp; left.</p><ul><li>One</li><li>Two</li></ul>"
TEXT = "The harbour Boats came in early this morning & left. One Two"


def labelled(i):
    return (f"<html><head><title>no</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy this now</div><article><h1>Title {i}</h1>"
            f"<p>{'some words of the article ' * (1 + i % 9)}</p><p>End.</p></article><footer>&copy; all rights reserved</footer></body></html>")


@pytest.fixture(scope="module")
def weights():
    return html_extraction.fit_weights([labelled(i) for i in range(40)])


@pytest.mark.parametrize("page, text", [
    (f"<body><header><a href=/>My site</a> All about boats</header><article>{STORY}</article></body>", TEXT),
    (f"<body><article><header><h2>Today</h2></header>{STORY}</article></body>", "Today " + TEXT),
    (f"<body><article>{STORY}</article><section class='comments'><article>I like this story very much indeed</article></section></body>", TEXT),
    (f"<body><article>{STORY}</article><aside>Other stories that many people read today</aside></body>", TEXT),
    (f"<body><article>{STORY}<div id=related>More about boats</div></article></body>", TEXT),
    (f"<body><svg class='i'/><article>{STORY}</article><p hidden></p></body>", TEXT),
    (f"<body><svg-icon name='a'></svg-icon><title-bar></title-bar><article>{STORY}</article></body>", TEXT),
    (f"<body><article>{STORY}<svg><title>Boat</title><text>icon</text></svg></article></body>", TEXT),
    (f"<body><form id='page'><nav>Home News Boats</nav><article>{STORY}</article></form></body>", TEXT),
    (f"<body><aside>never closed <article>{STORY}</article></body>", "never closed " + TEXT),
    ("<body><nav>Home News Boats Weather</nav><article><h1>Closed</h1></article><footer>&copy; us</footer></body>", "Closed"),
    ("<p>a<b>b</b>c\n\t d</p><p>e&#8217;f &lt;g&gt;</p>", "abc d e’f <g>"),
    ("<nav>Home</nav>", ""), ("", ""), (None, ""), ("<p>", ""), ("plain words", "plain words"),
])
def test_layouts(weights, page, text):
    assert main_text(page, weights) == text


def test_labelled_pages(weights):
    assert main_text(labelled(3), weights) == "Title 3 " + "some words of the article " * 4 + "End."


def test_unclosed_elements_take_linear_time(weights):
    began = time.time()
    assert main_text("<div class=ad>x" * 60_000, weights).count("x") == 60_000
    assert time.time() - began < 10


def test_report_of_odd_pages(spark, tmp_path):
    rows = [(i % 30, "u", labelled(i), "own", -1) for i in range(60)] + [(100, None, None, None, None), (101, "u", "", "own", 1), (102, "u", f"<article>{'é ' * 200_000}</article>", "", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/a/pages.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/b/pages.parquet")
    found = page_report(spark, f"{tmp_path}/a")
    assert found.columns[:4] == ["page_id", "url", "text", "n_chars"]
    by_id = {r.page_id: r for r in found.collect()}
    assert found.count() == 63 and by_id[100].text == by_id[101].text == "" and by_id[102].n_chars == 399_999
    assert by_id[7].text.startswith("Title ") and by_id[7].n_chars == len(by_id[7].text)
    assert page_report(spark, f"{tmp_path}/b").count() == 0
