"""Main text of pages that leave out tags, wrap their text, or hold longer notices than text."""

from __future__ import annotations

import pytest

from mvtariff.llm import main_text
from tests.llm.test_operators import prose

BODY, LONGER = " ".join(prose(1, 60)), " ".join(prose(2, 200))
PAGES = {
    "open head": (f"<html><head><title>T</title><meta charset=utf-8><body><p>{BODY}</p></body></html>", BODY),
    "open head without body": (f"<html><head><title>T</title><link href=x><p>{BODY}", BODY),
    "text after an open head": (f"<head><title>T</title>{BODY}", BODY),
    "title without head": (f"<title>T</title><p>{BODY}</p>", BODY),
    "self-closing drawing": (f"<body><div><svg/><p>{BODY}</p></div>", BODY),
    "self-closing parts of a drawing": (f"<body><div><svg><g/><text>T</text><path d=x /></svg><p>{BODY}</p></div>", BODY),
    "slash in another tag": (f"<body><div/><p>{BODY}</p>", BODY),
    "long notice": (f"<body><div class=cookie-notice><p>{LONGER}</p></div><div><p>{BODY}</p></div>", BODY),
    "long sidebar": (f"<body><div id=sidebar><p>{LONGER}</p></div><div><p>{BODY}</p></div>", BODY),
    "nothing but a notice": (f"<body><div class=notice><p>{BODY}</p></div>", BODY),
    "headline apart": (f"<body><div><h1>Head <i>line</i></h1></div><div>by Ann</div><div><p>{BODY}</p><p>{BODY}</p></div>", f"Head line\n{BODY}\n{BODY}"),
    "headline before the article": (f"<body><h1>Site</h1><h1>Headline</h1><article><p>{BODY}</p></article>", f"Headline\n{BODY}"),
    "headline inside": (f"<body><h1>Site</h1><article><h1>Headline</h1><p>{BODY}</p></article>", f"Headline\n{BODY}"),
    "only comments": (f"<body><div class=comments><p>{BODY}</p></div>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, text = PAGES[name]
    assert main_text.main_text(page) == text


def test_odd_rows_of_pages(spark):
    schema = "page_id long, url string, html string, text int, n_chars int"
    assert main_text.extracted(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a", f"<p>{BODY}"), (1, "a", f"<p>{BODY}"), (None, None, None), (2, "b", "<p>" + "wörd " * 100_000)]
    found = main_text.extracted(spark.createDataFrame([(*row, 1, 1) for row in rows], schema)).collect()
    long = "wörd " * 99_999 + "wörd"
    assert sorted(map(tuple, found), key=str) == sorted([(1, "a", BODY, len(BODY))] * 2 + [(None, None, "", 0), (2, "b", long, len(long))], key=str)
