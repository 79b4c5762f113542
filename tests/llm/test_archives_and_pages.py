"""WARC round trips and main text, on pages made up for the tests."""

from __future__ import annotations

import io

import pytest

from claimrisk.llm.main_text import extract_main_text, main_text
from claimrisk.llm.warc import _record, archive_pages, read_warc, scan_range


def test_pages_survive_the_round_trip_in_small_ranges(spark):
    pages = [(1, "http://a/\n1", "<p>é</p>" * 500), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>" * 500), (5, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x1f")]
    rows = read_warc(archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), "test-pages"), split_bytes=100).collect()
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_length, r.payload) for r in rows}
    text = pages[0][2].encode()
    assert len(rows) == 5 and got == {
        "urn:page:1": ("response", None, len(text), text),
        "urn:page:2": ("response", None, 0, b""),
        "urn:page:3": ("revisit", "urn:page:2", 0, None),
        "urn:page:4": ("revisit", "urn:page:1", len(text), None),
        "urn:page:5": ("response", None, 14 + 3, pages[4][2].encode()),
    }


def test_no_pages(spark):
    assert read_warc(archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), "test-none")).count() == 0


def test_magic_bytes_inside_a_record_begin_none():
    import zlib

    # a stored, uncompressed member whose payload holds another gzip member
    inner = zlib.compress(b"no archive", wbits=31)
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    member = packer.compress(_record("urn:x", "u", inner * 50, None)) + packer.flush()
    file = io.BytesIO(member * 3)
    for step in (7, 100, len(member), 10 * len(member)):
        found = [at for start in range(0, len(member) * 3, step) for at, *_ in scan_range(file, start, min(start + step, len(member) * 3))]
        assert found == [0, len(member), 2 * len(member)]


@pytest.mark.parametrize("split", [300, 1000, 1 << 20])
def test_an_archive_inside_a_record_adds_no_records(spark, tmp_path, split):
    import zlib

    def member(record: bytes, level: int) -> bytes:
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        return packer.compress(record) + packer.flush()

    inner = b"".join(member(_record(f"urn:inner:{k}", "u", bytes([65 + k]) * 90, None), 6) for k in range(12))
    outer = b"".join(member(_record(f"urn:outer:{k}", "u", payload, None), 0) for k, payload in enumerate([inner, b"text", inner * 2, b""]))
    (tmp_path / "a.warc.gz").write_bytes(outer)
    archives = spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz", len(outer))], "archive string, bytes long")
    got = {r.record_id: r.payload for r in read_warc(archives, split_bytes=split).collect()}
    assert got == {"urn:outer:0": inner, "urn:outer:1": b"text", "urn:outer:2": inner * 2, "urn:outer:3": b""}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice"><p>We use cookies on this long page of ours.</p></div>
<article><header><h1>A &amp; B</h1></header><p>First
  block.<p>Of.</p><aside>Read more</aside><p>Last&nbsp;one</p></article>
<section id="comments"><p>A reader's very long comment, longer than the article.</p></section><form>Name</form><footer>&copy; X</footer></body></html>"""


def test_article_without_its_frame():
    assert main_text(PAGE) == "A & B\n\nFirst block.\n\nOf.\n\nLast one"


def test_pages_without_an_article_element():
    assert main_text("<body><div class=menu>Home</div><div>One text.</div><div>And more.</div></body>") == "One text.\n\nAnd more."
    assert [main_text(x) for x in (None, "", "822", "<p>a<p>b &lt; c", "<script>x")] == ["", "", "822", "a\n\nb < c", ""]


@pytest.mark.parametrize("wrap, tag", [("select", "option"), ("nav", "li"), ("aside", "dd"), ("nav", "p")])
def test_end_tags_may_be_left_out(wrap, tag):
    assert main_text(f"<body><{wrap}>{f'<{tag}>x' * 500}</{wrap}><p>The text.") == "The text."
    assert main_text("<html><head><title>T</title><meta charset=utf-8><body><p>The text.") == "The text."


SENTENCES = "<p>A sentence of the text, and another one after it.</p>" * 5
ADVERT = "<div class=ad><p>Buy</p><p>this</p><p>now</p></div>"


def test_a_longer_text_outweighs_a_teaser_in_an_article_element():
    page = f"<body><div>{SENTENCES * 5}</div>{ADVERT}<article><p>Read this next</p></article>"
    assert main_text(page).startswith("A sentence")


def test_an_advert_does_not_split_a_text():
    page = f"<body><div>{SENTENCES}{ADVERT}<p>The end.</p></div>{ADVERT}<div>{SENTENCES}</div>{ADVERT}<div>Imprint</div>"
    assert main_text(page).split("\n\n")[5] == "The end." and main_text(page).count("\n\n") == 10


@pytest.mark.parametrize("mark", ["page has-sidebar", "no-sidebar", "with-header", "page-header-fixed", "search-result"])
def test_what_stands_around_the_article_is_no_frame(mark):
    article = f"<h1>Title</h1>{SENTENCES}{ADVERT}<p>The end.</p>"
    for page in (f"<article>{article}</article>", f"<form><div>{article}</div></form>"):
        text = main_text(f'<body><nav>Home</nav><div class="{mark}">{page}<aside>More</aside></div><footer>Imprint</footer>')
        assert text.split("\n\n")[0] == "Title" and text.split("\n\n")[-1] == "The end." and text.count("\n\n") == 6


def test_long_comments_stay_out_beside_an_article():
    comment = f"<article class=comment>{SENTENCES}</article>"
    page = f"<body><main><h1>Title</h1><p>Short news.</p><section class=comments>{comment * 3}</section></main>"
    assert main_text(page) == "Title\n\nShort news."


def test_the_sums_remove_an_unmarked_list_inside_the_article():
    pages = "".join(f"<li><a href=/{k}>Page {k} of the story</a></li>" if k % 4 else "<li>.</li>" for k in range(24))
    long = f"<p>{'A sentence of a long paragraph. ' * 20}</p>" * 5
    text = main_text(f"<body><article><h1>Title</h1>{long}<ul>{pages}</ul>{long}<p>End.</p></article>")
    assert "Page" not in text and "\n\n.\n\n" not in text and text.count("A sentence") == 200 and text.startswith("Title") and text.endswith("\n\nEnd.")
    short = "".join(f"<p>No. {k}</p>" for k in range(24))  # short lines of text are kept
    assert main_text(f"<body><article>{SENTENCES}{short}{SENTENCES}</article>").count("No.") == 24


def test_pages_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "x", "<p>é</p>"), (None, "x", None)], "page_id long, text string, html string")
    assert [(r.found.text, r.found.n_chars, r.text) for r in extract_main_text(pages, "found").collect()] == [("é", 1, "x"), ("", 0, "x")]
