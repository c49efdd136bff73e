"""Main text of web pages: page structure plus text that repeats across the pages of a host.

A page is cut into blocks.  Its text is what it marks as its article or, without
one, all that does not lie in menus, footers, adverts and the like.  Runs of
words before and after the page's own text that recur on other pages of the
host are dropped from it; captures of one page count as one.  Paragraphs and
headings of an article are its own text, even if other pages copy them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.bagminhash import duplicate_classes
from lexiscore.llm.url_templates import url_host
from lexiscore.llm.words import WordHashes, shingles
from lexiscore.session import BROADCAST_MAX_ROWS, broadcast_if_small, materialize

# NAMED elements are page furniture by their class, id or role only; an article may still start inside them.
# PROSE is a paragraph or heading that is neither in an article nor in page furniture.
ARTICLE, OPEN, MARKED, NAMED, PROSE = 0, 1, 2, 3, 4
# Tokens that a repeated run has at least.
MIN_RUN = 8
# Words of a host that one task searches.
PART_WORDS = 2_000_000
# Pages whose visible text is at least this similar are captures of one page.
SAME_PAGE = 0.9

_ARTICLE_TAGS = {"article", "main"}
_HIDDEN_TAGS = set("head script style noscript template svg iframe object select textarea button".split())
_FRAME_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
_FRAME_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(ads?|advert\w*|banner|cookies?|consent|notice|comments?|sidebar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|footer|header|masthead|promo|sponsored|share|social|related|newsletter|popup|modal)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Names of articles that accompany the page's own.
_SIDE_ARTICLES = {"ad", "ads", "comment", "comments", "promo", "related", "sponsored"}
_INLINE_TAGS = set("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_PROSE_TAGS = set("p blockquote pre h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())


class _Blocks(HTMLParser):
    """Collects every block of a page: its kind, whether it is a paragraph or heading, and its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool, list[str]]] = []
        self.regions: list[list] = []  # open marked elements: tag, kind, nested elements of the same tag
        self.fresh = True
        self.prose = False

    def kind(self) -> int | None:
        return self.regions[-1][1] if self.regions else OPEN

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.fresh |= tag not in _INLINE_TAGS
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS:
            self.prose = tag in _PROSE_TAGS
        if self.regions and self.regions[-1][0] == tag:
            self.regions[-1][2] += 1
        kind, inside = self.kind(), self.kind()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        frames = set() if tag in ("html", "body") else {name.lower() for name in _FRAME_NAMES.findall(names)}
        if inside == ARTICLE:
            frames.discard("header")  # an article's own header has its headline
        side = frames if inside == NAMED else frames & _SIDE_ARTICLES
        within = any(region[1] == ARTICLE for region in self.regions)
        if tag in _HIDDEN_TAGS:
            kind = None
        elif inside in (OPEN, NAMED) and tag in _ARTICLE_TAGS and not within and (tag == "main" or not side):
            kind = ARTICLE
        elif inside in (OPEN, ARTICLE, NAMED) and (tag in _FRAME_TAGS or (tag == "header" and inside == OPEN)):
            kind = MARKED
        elif inside in (OPEN, ARTICLE) and frames:
            kind = NAMED
        if kind != inside:
            self.regions.append([tag, kind, 0])
            self.fresh = True

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.fresh, self.prose = True, False
        for depth in range(len(self.regions) - 1, -1, -1):
            if self.regions[depth][0] == tag:
                if self.regions[depth][2]:
                    self.regions[depth][2] -= 1
                else:
                    del self.regions[depth:]
                    self.fresh = True
                return

    def handle_data(self, data: str) -> None:
        kind = self.kind()
        if kind is None:
            return
        if self.fresh:
            self.blocks.append((PROSE if kind == OPEN and self.prose else kind, self.prose, []))
            self.fresh = False
        self.blocks[-1][2].append(data)


def _visible_blocks(html: str | None) -> list[tuple[int, bool, str]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return [block for block in ((kind, prose, " ".join("".join(text).split())) for kind, prose, text in parser.blocks) if block[2]]


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """The visible blocks of a page in order, white space collapsed, blocks without text left out."""
    return [(kind, text) for kind, _, text in _visible_blocks(html)]


def distinct_runs(tokens: np.ndarray, pages: np.ndarray, blocks: np.ndarray, length: int = MIN_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every distinct run of ``length`` tokens inside a block: a place where it starts, and the lowest and highest page with it.

    ``pages`` and ``blocks`` name the page and block of every token.  Suffixes
    are sorted by prefix doubling up to ``length`` tokens; suffixes that are
    equal so far stand next to each other.
    """
    whole = np.flatnonzero(blocks[: max(len(tokens) - length + 1, 0)] == blocks[length - 1 :])
    if not len(whole):
        return whole, pages[:0], pages[:0]
    _, rank = np.unique(tokens, return_inverse=True)
    known = 1
    while known < length:
        step = min(known, length - known)
        after = np.concatenate([rank[step:] + 1, np.zeros(step, rank.dtype)])
        _, rank = np.unique(rank * (len(tokens) + 1) + after, return_inverse=True)
        known += step
    suffixes = whole[np.argsort(rank[whole], kind="stable")]
    starts = np.flatnonzero(np.r_[True, np.diff(rank[suffixes]) > 0])
    return suffixes[starts], np.minimum.reduceat(pages[suffixes], starts), np.maximum.reduceat(pages[suffixes], starts)


# ``kept`` blocks are a page's text but for the frames in it.
_PARSED = "id {kind}, url string, blocks array<struct<kind:int,prose:boolean,kept:boolean,text:string>>"


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of each page; of a page with an article, its blocks are kept, else those outside page furniture."""
    for batch in batches:
        pages = []
        for html in batch["html"]:
            blocks = _visible_blocks(html)
            kinds = (ARTICLE,) if any(kind == ARTICLE for kind, _, _ in blocks) else (OPEN, PROSE)
            pages.append([{"kind": kind, "prose": prose, "kept": kind in kinds, "text": text} for kind, prose, text in blocks])
        yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "blocks": pages})


def _page_words(pages: pd.Series) -> pd.DataFrame:
    """Hashes of a page's words where frames may be, the number of words per block, and the runs that would be dropped as frames."""
    hashes, words, sizes, doubtful = WordHashes(), [], [], []
    for blocks in pages:
        searched = [(block["kept"], hashes.of(block["text"].split())) for block in blocks if not (block["kind"] == ARTICLE and block["prose"])]
        words.append(np.concatenate([np.zeros(0, np.uint64), *(block for _, block in searched)]).view(np.int64))
        sizes.append(np.array([len(block) for _, block in searched], np.int32))
        runs = [shingles(block, MIN_RUN) for kept, block in searched if kept and len(block) >= MIN_RUN]
        doubtful.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *runs])).view(np.int64))
    return pd.DataFrame({"words": words, "sizes": sizes, "doubtful": doubtful})


def _host_runs(part: pd.DataFrame) -> pd.DataFrame:
    """The runs of some pages of a host, with the lowest and highest page; of all its pages, only those on several."""
    words = np.concatenate([np.zeros(0, np.int64), *part["words"]]).view(np.uint64)
    sizes = np.concatenate([np.zeros(0, np.int32), *part["sizes"]])
    pages = np.repeat(part["page"].to_numpy(), part["words"].map(len))
    places, first, last = distinct_runs(words, pages, np.repeat(np.arange(len(sizes)), sizes))
    runs = shingles(words, MIN_RUN)[places].view(np.int64)
    found = pd.DataFrame({"host": part["host"].iloc[0], "run": runs, "first": first, "last": last})
    return found if part["parts"].iloc[0] > 1 else found[first != last]


def unframed(blocks: list[tuple[int, bool, str]], framing: np.ndarray, hashes: WordHashes) -> str:
    """The text of a page's blocks without the runs in ``framing`` that lie around its own text.

    Its own text reaches from the first to the last block of at least a run
    that is mostly new, and over the paragraphs and headings next to these; what others
    quote from it, or it from them, stays.  Paragraphs and headings of an article
    are always its own, and so is all of an article without anything new.
    """
    split, covered, own = [text.split() for _, _, text in blocks], [], []
    for place, words in enumerate(split):
        found = np.isin(shingles(hashes.of(words), MIN_RUN), framing) if len(words) >= MIN_RUN else np.zeros(0, bool)
        covered.append(np.convolve(found, np.ones(MIN_RUN)) > 0.5 if len(found) else np.zeros(len(words), bool))
        if blocks[place][:2] == (ARTICLE, True) or (len(found) and covered[-1].mean() < 0.5):
            own.append(place)
    if not own and blocks[0][0] == ARTICLE:
        own = [0, len(blocks) - 1]
    first, last = (own[0], own[-1]) if own else (len(blocks), -1)
    while own and first > 0 and blocks[first - 1][1]:
        first -= 1
    while own and last + 1 < len(blocks) and blocks[last + 1][1]:
        last += 1
    return " ".join(word for place, words in enumerate(split) for word, framed in zip(words, covered[place]) if first <= place <= last or not framed)


def _unframed_text(pages: pd.Series, framing: pd.Series) -> pd.Series:
    """Texts of the pages with frames; the others have none here."""
    hashes = WordHashes()
    return pd.Series([
        None if runs is None else unframed([(b["kind"], b["prose"], b["text"]) for b in blocks], np.asarray(runs, np.int64).view(np.uint64), hashes)
        for blocks, runs in zip(pages, framing)
    ], dtype=object)


def recurring_runs(words: DataFrame) -> DataFrame:
    """``host, run`` for the runs of words that are on several pages of a host.

    The token streams of a host's pages are searched by a suffix array.  A host
    too large for one task is searched in parts, which send each distinct run
    once, and the parts' runs are put together.
    """
    parts = words.groupBy("host").agg(F.ceil((F.sum(F.size("words")) + 1) / PART_WORDS).alias("parts"))
    dealt = words.join(broadcast_if_small(materialize(parts, "host-parts")), "host").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    dealt = dealt.select("host", "part", "parts", "page", "words", "sizes")
    runs = dealt.groupBy("host", "part").applyInPandas(_host_runs, "host string, run long, first long, last long")
    common = runs.groupBy("host", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last")
    return broadcast_if_small(materialize(common.select("host", "run"), "recurring-runs"))


def framing_runs(parsed: DataFrame) -> DataFrame:
    """``row, framing`` for the pages whose text has runs that recur on a different page of the host.

    All pages of all hosts are searched.  Where text recurs, captures of one
    page are found, and the search is repeated with these as one page.
    """
    page_words = F.pandas_udf(_page_words, "words array<long>, sizes array<int>, doubtful array<long>")
    words = parsed.select("row", "host", page_words("blocks").alias("found")).select("row", "host", "found.*")
    words = materialize(words.withColumn("page", F.col("row")), "page-words")
    doubtful = words.select("row", "host", F.explode("doubtful").alias("run"))
    framing = materialize(doubtful.join(recurring_runs(words), ["host", "run"]), "framing")
    if not framing.isEmpty():
        hosts = broadcast_if_small(materialize(framing.select("host").distinct(), "hosts-to-compare"))
        visible = materialize(parsed.join(hosts, "host").select("row", _kept_text().alias("text")), "visible-texts")
        classes = duplicate_classes(visible, "row", "text", SAME_PAGE).select("row", F.xxhash64("class_key").alias("page"))
        framing = materialize(framing.join(recurring_runs(words.drop("page").join(classes, "row")), ["host", "run"]), "framing")
    pages = framing.groupBy("row").agg(F.collect_list("run").alias("framing"))
    return F.broadcast(pages) if framing.count() <= BROADCAST_MAX_ROWS else pages


def _kept_text() -> Column:
    return F.array_join(F.transform(F.filter("blocks", lambda block: block["kept"]), lambda block: block["text"]), " ")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text, n_chars`` per page; NULL or empty pages have an empty text."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    parsed = rows.mapInPandas(_parsed, _PARSED.format(kind=pages.schema[id_col].dataType.simpleString()))
    parsed = materialize(parsed.select("*", url_host(F.col("url")).alias("host"), F.monotonically_increasing_id().alias("row")), "parsed-pages")
    found = parsed.join(framing_runs(parsed), "row", "left")
    framed = F.when(F.col("framing").isNotNull(), F.filter("blocks", lambda block: block["kept"]))
    text = F.coalesce(F.pandas_udf(_unframed_text, "string")(framed, F.col("framing")), _kept_text())
    found = found.select("id", "url", text.alias("text"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
