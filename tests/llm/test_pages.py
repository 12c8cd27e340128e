from __future__ import annotations

import random

from tallyspark.llm.htmltext import extract_main_text, page_lines, shared_lines
from tallyspark.llm.warc import block_digest, derive_records, record_bytes, write_archives


def lcs_length(a: list[int], b: list[int]) -> int:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(9))] for _ in range(2))
        shared = sorted(shared_lines(a, b))
        rest = iter(b)
        assert len(shared) == lcs_length(a, b) and all(a[i] in rest for i in shared)


def test_markup_decides_what_is_seen():
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header><nav><ul><li>Menu<li>More</nav>"
        "<article><h1>Head &amp; more</h1><p>One <b>two</b>\n three<p class='ad'>Buy<p>Four<br>five<script>var t='</p>'</script>"
        "<aside>Beside</aside><div id='comments'><p>First!</p></div></article><form>Name <input></form><footer>&copy;</footer></body></html>"
    )
    assert [text for role, text in page_lines(html) if role == "main"] == ["Head & more", "One two three", "Four five"]
    assert page_lines("<p>open <b>a < b &am") == [("other", "open a < b &am")]


def test_names_are_matched_whole_and_articles_outlast_their_wrappers():
    def main(html: str) -> list[str]:
        return [text for role, text in page_lines(html) if role == "main"]

    parts = "<h2 id='search-results'>Results</h2><section id='related-work'><p>Work</p></section><div class='related-posts'>More</div>"
    assert main(f"<div class='layout has-sidebar'><article>{parts}</article></div>") == ["Results", "Work"]
    assert main("<div class='widget'><div>Menu</div><article><p>Body</p></article></div>") == ["Body"]
    assert main("<article>Body</article><div class='related'><article>Teaser</article></div>") == ["Body"]
    assert main("<article>Body<div id='comments'><article>First!</article></div></article>") == ["Body"]


def test_nested_articles_are_judged_by_their_class():
    for html in (
        "<article>Body<article class='comment'>First!</article></article>",
        "<main><p>Body</p><article class='card related'>Teaser</article></main>",
    ):
        assert [text for role, text in page_lines(html) if role == "main"] == ["Body"]


def test_copies_and_teasers_don_t_hide_the_story(spark):
    """Made-up pages: a story and its print version, and a story beside a teaser that is marked as an article."""
    def page(n: int, path: str, *lines: str) -> tuple:
        return n, f"http://a.example/{path}", "".join(f"<div>{line}</div>" for line in ("Home", "All topics", *lines, "All rights reserved"))

    story = [f"The river rose on day {n} of the flood." for n in range(8)]
    other = [f"A town built bridge number {n}." for n in range(8)]
    rows = [
        page(1, "flood", *story, "Read more"), page(2, "flood?print=1", *story, "Printed today"), page(3, "town", *other),
        page(4, "zebra", *[f"Zebras sleep {n} hours." for n in range(5)], "<article>See the town</article>"),
    ]
    got = {r.page_id: r.text.split("\n") for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == [*story, "Read more"] and got[2] == [*story, "Printed today"] and got[3] == other
    assert got[4] == [f"Zebras sleep {n} hours." for n in range(5)]


def test_neighbours_tell_what_a_site_repeats(spark):
    def page(n: int, host: str, text: str) -> tuple:
        return n, f"http://{host}/x/{n}", f"<div>Home</div><div>Welcome</div><div>{text}</div><div>All rights</div>"

    rows = [page(n, "a.example", f"text {n}") for n in range(40)]
    rows += [(50, "http://b.example/", "<p>alone</p>"), (51, None, None), (52, "http://a.example/x/7", ""), (None, None, "<p>no address</p>")]
    rows += [page(60, "c.example", "copied"), page(60, "c.example", "copied")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id if r.page_id is not None else -1, r.text) for r in extract_main_text(pages).collect())
    copied = "Home\nWelcome\ncopied\nAll rights"
    assert got == [(-1, "no address"), *[(n, f"text {n}") for n in range(40)], (50, "alone"), (51, ""), (52, ""), (60, copied), (60, copied)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_archive_records_refer_to_their_response(spark, scratch_dir):
    body = "<title>A  page</title><a href='/next'>Next</a><p>Olé</p>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Cache: hit\r\n\r\n" + body.encode("latin-1")
    headers = {"WARC-Target-URI": "http://a.example/x", "WARC-Date": "2025-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [("<urn:1>", headers, bytearray(block)), ("<urn:2>", None, None), (None, {}, bytearray(b"HTTP/1.1 404"))]
    records = derive_records(spark.createDataFrame(rows, "record_id string, headers map<string,string>, block binary"))
    got = records.collect()
    assert len(got) == 6 and {r.warc_type for r in got} == {"metadata", "conversion"}
    first = {r.warc_type: r for r in got if r.refers_to == "<urn:1>"}
    assert first["conversion"].block == "Next\nOlé"
    about = first["metadata"].block.split("\r\n")
    assert {"title: A page", "outlink: http://a.example/next", "http-header-x-cache: hit"} <= set(about)
    for r in got:
        head = {h.name: h.value for h in r.headers}
        assert head["WARC-Refers-To"] == r.refers_to and head["WARC-Record-ID"] == r.record_id
        assert head["WARC-Block-Digest"] == block_digest(r.block.encode()) and int(head["Content-Length"]) == len(r.block.encode())
    assert first["metadata"].headers[3].value == "http://a.example/x"
    write_archives(records.where("refers_to = '<urn:1>'").coalesce(1), f"{scratch_dir}/archive")
    written = b"".join(r.content for r in spark.read.format("binaryFile").load(f"{scratch_dir}/archive/*.txt").collect())
    assert written == b"".join(record_bytes([(h.name, h.value) for h in r.headers], r.block) for r in (first["metadata"], first["conversion"]))
