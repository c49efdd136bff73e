"""Page operators on small made-up pages."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lexiscore.llm import boilerplate, url_templates, warc

SCHEMA = "page_id long, url string, html string, host string"


def test_captures_round_trip(spark, tmp_path):
    copy = "<p>ü\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(1, "http://b.org/2", copy), (2, "http://a.org/1", copy), (3, None, "short"), (4, "http://a.org/0", "short"), (5, "http://a.org/x\ny", None), (None, "", copy)]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    captures = warc.capture_history(pages, str(tmp_path / "archives")).collect()
    assert [c.url_key for c in captures] == sorted(c.url_key for c in captures)
    found = {c.page_id: c for c in captures}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (c.record_type, c.refers_to) for i, c in found.items()} == {
        1: ("revisit", 2), None: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}
    }
    assert warc.capture_history(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_loser_tree_merges_like_sorting():
    draw = np.random.default_rng(3)
    for count in (0, 1, 2, 5, 8):
        runs = [sorted(draw.integers(0, 20, draw.integers(0, 9)).tolist()) for _ in range(count)]
        assert list(warc.LoserTree(runs, lambda value: value)) == sorted(sum(runs, []))


def test_main_text(spark):
    frame = "one two three four five six seven eight nine ten"
    article = '<html><title>no</title><nav>menu</nav><article><h1>A &amp; b</h1><p>c <b>d</b>\n e<div class="comments">no</div></article><footer>no</footer>'
    rows = [(1, "http://h/1", article), (2, "http://h/2", f"<div>{frame}</div><div>own text</div>"), (3, "http://h/3", f"<div>{frame}</div><div>else</div>")]
    pages = spark.createDataFrame([(*row, "clash") for row in [*rows, (4, None, None), (None, "", "")]], SCHEMA)
    found = {r.page_id: (r.text, r.n_chars) for r in boilerplate.main_text(pages).collect()}
    assert found == {1: ("A & b c d e", 11), 2: ("own text", 8), 3: ("else", 4), 4: ("", 0), None: ("", 0)}


def test_articles_inside_elements_with_the_names_of_page_furniture():
    def article(html):
        return [text for kind, text in boilerplate.page_blocks(html) if kind == boilerplate.ARTICLE]

    assert boilerplate.page_blocks('<body class="home has-sidebar"><p>text</p>') == [(boilerplate.PROSE, "text")]
    assert article('<div class="sidebar"><p>no</p><article>text</article></div>') == ["text"]
    assert article('<article><header class="entry-header"><h1>Title</h1></header>text<div class="comments"><article>no</article></div></article>') == ["Title", "text"]


def test_main_text_keeps_captures_and_quotes_and_drops_frames_of_large_hosts(spark):
    """Invented pages without an article tag."""
    story = [" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c")]
    quote = " ".join(story[1].split()[10:30])
    frame = " ".join(f"frame{i}" for i in range(10))
    bodies = {"http://s/1": story[0], "https://s/1": story[0], "http://s/1?utm_source=x": story[0] + " now", "http://s/2": story[1], "http://s/3": f"{story[2]} {quote}"}
    large = {f"http://l/{i}": " ".join(f"p{i}w{k}" for k in range(12)) for i in range(300)}
    rows = [(i, url, f"<p>{text}</p>", None) for i, (url, text) in enumerate((bodies | large).items())]
    rows = [(i, url, f"<div>{frame}</div>{html}" if url in ("http://l/7", "http://l/90", "http://l/200") else html, None) for i, url, html, _ in rows]
    found = {r.url: r.text for r in boilerplate.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == bodies | large


def test_frames_inside_articles_are_found_by_their_recurrence(spark):
    """Made-up pages that all mark an article, with an unmarked notice around its text."""
    notice, copied = (" ".join(f"{name}{i}" for i in range(12)) for name in ("notice", "copied"))
    own = [" ".join(f"p{page}w{i}" for i in range(30)) for page in range(4)]
    bodies = [f"<div>{notice}</div><h1>{copied}</h1><div>{text}</div><p>{copied}</p><div>{notice}</div>" for text in own]
    want = [f"{copied} {text} {copied}" for text in own]
    bodies += [f"<div>{copied} {notice}</div>", f"<p>{notice}</p>"]
    want += [f"{copied} {notice}", notice]
    rows = [(i, f"http://h/{i}", f"<nav>menu</nav><article>{body}</article>", None) for i, body in enumerate(bodies)]
    found = boilerplate.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(want))


def test_distinct_runs_match_brute_force():
    draw = np.random.default_rng(5)
    for size, length in ((200, 5), (200, 1), (4, 5), (0, 5)):
        tokens, pages, blocks = draw.integers(0, 3, size), np.arange(size) // 50, np.arange(size) // 25
        want = {}
        for i in range(size - length + 1):
            if blocks[i] == blocks[i + length - 1]:
                first, last = want.get(run := tuple(tokens[i : i + length]), (pages[i], pages[i]))
                want[run] = (min(first, pages[i]), max(last, pages[i]))
        places, first, last = boilerplate.distinct_runs(tokens, pages, blocks, length)
        assert {tuple(tokens[p : p + length]): (a, b) for p, a, b in zip(places, first, last)} == want and len(places) == len(want)


def test_hosts_searched_in_parts_give_the_same_texts(spark, monkeypatch):
    """Made-up pages: frames around texts, one of which quotes a paragraph of another, and a very long one."""
    head, foot = (" ".join(f"{name}{i}" for i in range(9)) for name in ("head", "foot"))
    texts = [[" ".join(f"p{page}b{block}w{i}" for i in range(20)) for block in range(3)] for page in range(6)]
    texts[2][1] = texts[4][0]
    texts[5][1] = "long " * 200_000 + "end"
    for pages in (2, 3, 6):
        rows = [(i, f"http://h/{i}", f"<div>{head}</div><p>{'<p>'.join(blocks)}</p><div>{foot} {i}</div>", None) for i, blocks in enumerate(texts[:pages])]
        want = {i: " ".join([*blocks, str(i)]) for i, blocks in enumerate(texts[:pages])}
        for words in (2_000_000, 50):
            monkeypatch.setattr(boilerplate, "PART_WORDS", words)
            found = boilerplate.main_text(spark.createDataFrame(rows, SCHEMA))
            assert {r.page_id: r.text for r in found.collect()} == want


def test_texts_do_not_depend_on_article_tags(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    bare = pages.withColumn("html", F.regexp_replace("html", "(</?)article", "$1div"))
    want, found = ({r.page_id: r.text for r in boilerplate.main_text(p).collect()} for p in (pages, bare))
    assert found == want


def test_url_verdicts(spark):
    rules = {"net/": "block", "good.net/en/": "allow", "site.org/bad/1": "block", "site.org/bad/2": "block"}
    urls = {1: "http://WWW.Good.net/en/x?q", 2: "http://good.net/de/", 3: "http://net", 4: "http://xnet/", 5: None, 6: "no url", 7: "http://site.org/bad/3", 8: "http://site.org/fine/3"}
    urls |= {i: f"http://site.org/bad/{1 + i % 2}{i}" for i in range(100, 160)}
    pages = spark.createDataFrame([(i, url, None, "clash") for i, url in urls.items()], SCHEMA)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert found[1] == ("www.good.net", "/en/x", "good.net/en/", "allow")
    assert found[2] == ("good.net", "/de/", "net/", "block")
    assert found[3] == ("net", "", None, "allow") and found[4] == ("xnet", "/", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][3] == "block" and found[8][3] == "allow"
    assert len(found) == len(urls)


def test_url_verdicts_do_not_depend_on_the_number_of_sections(spark):
    for sections in (10, 80):
        urls = [f"http://site.org/de/{i}" for i in range(40)] + [f"http://site.org/news{'x' * n}/{n}" for n in range(sections)]
        pages = spark.createDataFrame([(i, url, None, None) for i, url in enumerate(urls)], SCHEMA)
        found = url_templates.judge_urls(pages, {"site.org/de/": "block"}).collect()
        assert {r.page_id for r in found if r.verdict == "block"} == set(range(40))
