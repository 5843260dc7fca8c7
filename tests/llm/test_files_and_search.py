"""Files that must read back as written, page texts, and vector search, on small made-up rows."""

import base64
import gzip
import hashlib
import os
import time
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rainfold.llm import html_text, token_files, vector_search, warc

from .conftest import ODD_TEXTS


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_read_back_as_encoded(spark, scratch, words, name, by_word):
    content = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    assert token_files.keeps_words_apart(content) == by_word
    texts = ODD_TEXTS + [words(50, 1).title() + "!? it's; A.B, <|endoftext|>x É. İIΣ. 12,5", words(50, 2)]
    rows = [(i * 7 % 8, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/tokens", content, end_id=1)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_str(content)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (str(i), plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows)


def test_new_words_are_encoded_together():
    """On words made up for the test: one call for all that are plain letters, whatever marks follow them."""
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    encoder, plain, calls = token_files.WordEncoder(content), Tokenizer.from_str(content), []

    class Counting:
        def encode_batch_fast(self, texts, **settings):
            calls.extend(texts)
            return plain.encode_batch_fast(texts, **settings)

    encoder.tokenizer = Counting()
    for text in ("Onulo verata*** mirané ***", "verata*** Mirané, onulo###", "İ. İ*** ſİ!? ﬁn... e\u0301*** it's! <|endoftext|>!!"):
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids
        if text.startswith("Onulo"):
            assert sorted(len(t.split()) for t in calls if t) == [1, 3]
    assert not [t for t in calls if "verata***" in t]


def test_archives_read_back_as_written(spark, scratch):
    pages = [(1, "http://a.example/x y?q=é", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u\r\nX-Injected: 1", None), (4, "u", ""),
             (5, "u", "é\r\n\r\n" * 9), (None, "u", "alone"), (2, "u", "<p>same</p>")]
    docs = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(docs, f"{scratch}/all")
    got = warc.read_archives(spark, f"{scratch}/all").collect()
    assert len(got) == len(pages)
    for row in got:
        html = next(h for i, u, h in pages if str(i or "") == row.record_id and u == row.url) or ""
        peers = [i or 0 for i, _, h in pages if (h or "") == html]
        revisit = row.record_id != str(max(peers) or "")
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (str(max(peers)) if revisit else None)
        assert bytes(row.payload) == (b"" if revisit else html.encode())
        assert row.payload_bytes == len(html.encode())
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    few = warc.read_archives(spark, f"{scratch}/all", selected="record_id = '5'").collect()
    assert [r.record_id for r in few] == ["5"]
    archive = next(Path(f"{scratch}/all").glob("*.warc.gz"))
    assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_small_payloads_are_never_revisits(spark, scratch):
    docs = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                 "page_id long, url string, html string")
    warc.write_archives(docs, f"{scratch}/all", revisit_bytes=3)
    assert {r.record_id: r.refers_to for r in warc.read_archives(spark, f"{scratch}/all").collect()} == {
        "1": None, "2": None, "3": "4", "4": None}


def test_nearby_ranges_are_read_together():
    ranges = [(0, 10), (10, 5), (40, 5), (1000, 5)]
    assert [*warc.coalesced(ranges, gap=30, most=100)] == [ranges[:3], ranges[3:]]
    assert [*warc.coalesced(ranges, gap=30, most=20)] == [ranges[:2], [ranges[2]], [ranges[3]]]


def test_page_layout():
    page = """<title>no</title><script>no</script><h1>Head</h1>a &amp;
      <b>b</b><p>One<p>Two<div hidden>no<p>no</div><ul><li>x<li>y<ol><li>1<li>2</ol></ul>
      <table><tr><th>Name<th>n<tr><td>long name<td>7</table><pre> a
  b</pre>end<br>line<!-- no --><div style="display:none">no</div>"""
    assert html_text.visible_text(page) == (
        "Head\n\na & b\n\nOne\n\nTwo\n\n- x\n- y\n  1. 1\n  2. 2\n\nName       n\nlong name  7\n\n a\n  b\n\nend\nline")


def test_odd_pages(spark):
    pages = [None, "", "plain < text", "<p", "</td></x>a<td>b", "<div>" * 30_000 + "deep", "<script>never closed", '<a href="x>y']
    assert [html_text.visible_text(p) for p in pages[:3]] == ["", "", "plain < text"]
    docs = spark.createDataFrame([(p, "old") for p in pages], "html string, text string")
    got = html_text.with_visible_text(docs).collect()
    assert got[5].text == "deep" and got[6].text == "" and got[4].text == "ab"


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-50, 50, (400, 6)))]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [(500, None), (501, [1, None, 2, 3, 4, 5]), (None, rows[0][1]), (502, [9, 9])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = table.where("vec_id % 10 = 0 OR vec_id = 502")
    got = vector_search.top_products(table, asked, k=5, shard_rows=90, query_rows=20, sample_rows=30).collect()
    good = [(i, v) for i, v in rows if i is not None and v and None not in v]
    expected = set()
    for query, vector in good:
        if query % 10 == 0 or query == 502:
            near = sorted((-int(np.dot(vector, v)), i) for i, v in good if i != query and len(v) == len(vector))[:5]
            expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(near, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert vector_search.top_products(table.where("false"), asked.where("false")).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><p>Text", "Text"),
    ("<head> <meta charset=utf-8><style>p {}</style>\n Text <b>on</b>", "Text on"),
    ("<head><noscript><img src=a></noscript><template>no</template><title>T</title></head>Text", "Text"),
])
def test_heads_without_end_tag(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("attributes, hidden", [
    ('title="A hidden gem"', False), ('class="hidden md:block"', False), ('style="overflow: hidden !important"', False),
    ('data-style="display:none"', False), ('style="display:none; display:block"', False), ("hidden", True),
    ("class=a HIDDEN=''", True), ("style='color:red;Display : none!important;display:block'", True),
    ("style=visibility:hidden", True), ('title="style" style="background:url(a;b);visibility:hidden;"', True),
])
def test_only_hidden_elements_are_left_out(attributes, hidden):
    assert html_text.visible_text(f"a <span {attributes}>b</span>") == ("a" if hidden else "a b")


@pytest.mark.parametrize("page, text", [
    ("<p>Sales <svg><title>Chart</title><defs><text>no</text></defs><path d='M0'/><text x=1>May</text><text>June</text></svg> up",
     "Sales May June up"),
    ("<div hidden><svg><text>no</text></svg></div>a", "a"),
    ("Size: <select><option>S<option selected>M<option>L</select> left", "Size: M left"),
    ("<select><option disabled>Pick<option>S<option>L</select>", "S"),
    ("<select multiple><option>S</option><option>L</option></select>", "S L"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("<table><tr><td>a<br>b<td>c<tr><td>ddd<td>e</table>", "a    c\nb\nddd  e"),
    ("<style>/* x */ .gone, p#x {display: none} @media print {.kept {display: none}}</style>"
     "<b class='gone big'>no</b><p id=x>no</p><i class=kept>yes</i>", "yes"),
    ("<style>.gone {display: none} b.gone {display: inline}</style><b class=gone>yes</b><i class=gone>no</i>", "yes"),
    ("<style>.gone {display: none}</style><b class=gone style='display: block'>yes</b>", "yes"),
])
def test_drawings_choices_spans_and_style_rules(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("part", ["<style>", "<style>@", "<style>a{(", "<select><option>a", "<svg><text>a", "<!--"])
def test_long_malformed_pages_take_no_longer_per_character(part):
    """Pages made up of one unclosed part, over and over."""
    started = time.process_time()
    html_text.visible_text(part * 30_000)
    assert time.process_time() - started < 10
