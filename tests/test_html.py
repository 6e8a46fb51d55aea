"""The HTML reader on pages that leave out end tags, hold bare signs or very many links."""

from __future__ import annotations

import time

import pyarrow as pa

from zonescore.operators.html import PIECE_BYTES, cards, parse, parse_batches, tables, text_of, text_run_batches


def test_omitted_cell_and_row_ends():
    (table,) = tables(parse("<table><tr><th>Area<th>Score<tr><td>Ward 1<td>98<tr><td>Ward 2<td>77</table>"))
    assert table["headers"] == ["area", "score"]
    assert table["rows"] == [[], ["Ward 1", "98"], ["Ward 2", "77"]]


def test_implied_ends_stop_at_the_enclosing_table_and_list():
    outer, inner = tables(parse("<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>"))
    assert inner["rows"] == [["b", "c"]] and outer["rows"][0] == ["a b c d", "b", "c", "e"]
    page = parse('<ul><li><a href="/x">one</a> first<ul><li>sub</ul> more<li><a href="/y">two</a> second</ul>')
    assert [c["text"] for c in cards(page, "B", 300, set(), "portal.test")] == ["one first sub more", "two second"]


def test_text_around_a_bare_sign_stays_whole():
    assert text_of(parse("<p>area<5 &amp; rising</p><p>a<!-- x -->b</p>")) == "area<5 & rising a b"


def test_a_card_with_thousands_of_links_is_read_once():
    page = parse("<div>" + '<a href="/l">a link to a home</a>' * 4000 + "</div>")
    start = time.perf_counter()
    (card,) = cards(page, "B", 300, {"h2"}, "portal.test")
    assert len(card["link_texts"]) == 4000 and time.perf_counter() - start < 1


def test_results_are_handed_on_before_a_whole_batch_is_parsed():
    # Made-up pages, each with a third of the text that is parsed at once; one has none, one has more than all.
    texts = [f"<p>page {i}" + " x" * (PIECE_BYTES // 6) for i in range(9)]
    texts[4], texts[7] = None, "<p>page 7" + " x" * PIECE_BYTES
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(9)], "source_kind": ["a"] * 9, "html": texts})
    profile = {"profile": "A", "prefix": 300, "headings": [], "host": "portal.test"}
    for read in (parse_batches({"a": profile}), text_run_batches):
        found = list(read(iter([batch])))
        assert [b.num_rows for b in found] == [2, 3, 2, 1, 1]
        assert [url for b in found for url in b.column("url").to_pylist()] == batch.column("url").to_pylist()
    assert list(parse_batches({})(iter([batch.slice(0, 0)])))[0].num_rows == 0
