"""Main text of web pages, with the boilerplate of their hosts found by suffix arrays.

A page's article and what it shows outside of it are each read as a stream of tokens.  The
distinct streams of a host are joined and their suffixes sorted, which puts equal passages
side by side.  Passages on a fair share of the host's pages are boilerplate, and blocks
that they cover are removed; unique runs stay, unless markup says that they are no main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored
from pdulens.llm.words import Words, text_buffers

#: Tokens that a passage has at least, and the host's distinct pages that hold it: a number and a share.
#: Articles quote and continue one another, so within them the share is larger.
RUN, LEAST_PAGES, SHARE, ARTICLE_SHARE = 6, 3, 0.3, 0.5
#: Tokens whose suffixes one task sorts, and boilerplate runs that are sent to every task.
SHARD_TOKENS, BROADCAST_RUNS = 1_000_000, 4_000_000
#: Streams of a task that are enough to tell from them alone which passages are rare on the whole host.
MANY_STREAMS = 100

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "form", "button",
          "select", "textarea", "canvas", "audio", "video", "datalist"}
FRAME = {"nav", "footer", "aside", "menu", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "math", "mi", "mn", "mo", "mrow", "msub", "msup", "mfrac", "msqrt", "mtext"}
#: Words in class, id or role that mark what is no part of an article.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
               "consent", "contentinfo", "cookie", "cookies", "footer", "menu", "menubar", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
               "sponsored", "subscribe", "toolbar"}
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


class _Blocks(HTMLParser):
    """Text blocks of a page as (text, in the article, in a frame)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.parts: list[str] = []
        self.depth = Counter()  # of each open tag, so that an end tag without a start costs nothing

    def _close(self, k: int) -> None:
        for tag, *_ in self.open[k:]:
            self.depth[tag] -= 1
        del self.open[k:]

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, *self.open[-1][1:3]))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in ("br", "wbr", "hr", "img"):
                self.parts.append(" " if tag != "wbr" else "")
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            while tag in CLOSED_BY and self.open[-1][0] in CLOSED_BY[tag] | INLINE and len(self.open) > 1:
                if not any(self.depth[t] for t in CLOSED_BY[tag]):
                    break
                self._close(-1)
        _, article, frame, hidden = self.open[-1]
        attrs = dict(attrs)
        marks = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        # Inside an article, a word counts only by itself: class="ad", but not class="share-price".
        words = marks.split() if article else re.split(r"[^a-z]+", marks)
        frame |= tag in FRAME or tag == "header" and not article or tag not in ("body", "html", "article", "main") \
            and not FRAME_WORDS.isdisjoint(words)
        hidden |= tag in HIDDEN or "hidden" in attrs or attrs.get("aria-hidden") == "true"
        self.depth[tag] += 1
        self.open.append((tag, article or tag in ("article", "main"), frame, hidden))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        if not self.depth[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._close(k)
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def handle_data(self, data):
        if not self.open[-1][3]:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[str, bool, bool]]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def _parts(blocks: list) -> tuple[list[str], list[str]]:
    """The texts outside a page's article, and those of the article without its frames."""
    return [text for text, article, _ in blocks if not article], [text for text, article, frame in blocks if article and not frame]


def suffix_array(tokens: np.ndarray, reach: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes ordered by their first `reach` tokens, and how many tokens (fewer than 2 * reach) each
    shares with the one before.

    Ranks of 1, 2, 4 ... tokens come from ranks of half as many; they also tell how far
    two suffixes agree.
    """
    n, ranks = len(tokens), [np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1]
    while 1 << len(ranks) <= reach:
        half = 1 << len(ranks) - 1
        later = np.append(ranks[-1][half:], np.zeros(min(half, n), np.int64))
        ranks.append(np.unique(ranks[-1] * (n + 1) + later[:n], return_inverse=True)[1].astype(np.int64) + 1)
    order = np.argsort(ranks[-1], kind="stable")
    shared, a, b = np.zeros(n, np.int64), order[:-1], order[1:]
    for k in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[k], 0)
        x, y = (np.minimum(i + shared[1:], n) for i in (a, b))
        shared[1:] += ((rank[x] == rank[y]) & (np.maximum(x, y) + (1 << k) <= n)).astype(np.int64) << k
    return order, shared


def repeated_passages(streams: list[str], least: float = 2) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of RUN tokens that at least `least` of the streams hold, and in how many streams each stands."""
    words = Words(*text_buffers(pa.array(streams, pa.string())))
    stream = np.repeat(np.arange(len(streams)), np.diff(words.bounds))
    # A token of its own ends each stream, so that no passage goes over an end.
    ends = words.bounds[1:]
    tokens = np.insert(words.hashes, ends, np.arange(len(streams), dtype=np.uint64))
    order, shared = suffix_array(tokens, reach=1 << (RUN - 1).bit_length())  # further tokens would not change which runs are equal
    stream = np.insert(stream, ends, np.arange(len(streams)))
    group = np.cumsum(shared < RUN)
    found = np.unique(group * len(streams) + stream[order]) // max(1, len(streams))
    pages = np.bincount(found, minlength=int(group[-1]) + 1 if len(group) else 0)
    first = np.flatnonzero((shared < RUN) & (pages[group] >= least))
    # Places among the words alone, whose runs have keys that are the same in every task.
    at = order[first]
    own, pages = stream[at], pages[group[first]]
    at = at - own
    whole = at + RUN <= words.bounds[own + 1]
    at, own, pages = at[whole], own[whole], pages[whole]
    runs, bounds = words.shingles(RUN)
    return runs[at - words.bounds[own] + bounds[own]], pages


def page_streams(pages: DataFrame) -> DataFrame:
    """(host, article, stream): the texts in and outside the articles of pages (host, html), each once per task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                for article, texts in enumerate(_parts(page_blocks(html.as_py() or ""))):
                    row = (host, bool(article), " ".join(texts))
                    if texts and hash(row) not in seen:
                        seen.add(hash(row))
                        rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.bool_(), pa.string()))],
                                             ["host", "article", "stream"])

    return pages.select("host", "html").mapInArrow(read, "host long, article boolean, stream string")


def boilerplate_runs(pages: DataFrame) -> DataFrame:
    """(host, outside, inside): the keys of the token runs on a fair share of a host's distinct pages (host, html),
    outside their articles and within.

    Each such run fills that share of the pages, so a host has few.  A large host's pages are
    dealt over tasks; what is on a share of them all is also on at least half that share of each task's.
    """
    contents = pages.groupBy("host", F.xxhash64("html")).agg(F.max(F.length("html")).alias("n"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("n") / (6 * SHARD_TOKENS)))
    size = small_side(stored(contents.groupBy("host").agg(shards.alias("shards")), "hosts"))

    def find(table: pa.Table) -> pa.Table:
        streams = list(dict.fromkeys(table["stream"].to_pylist()))
        host, article, shards = (table[c][0].as_py() for c in ("host", "article", "shards"))
        least = (ARTICLE_SHARE if article else SHARE) * len(streams)
        if shards > 1:
            least = least / 2 if len(streams) >= MANY_STREAMS else 1
        runs, n = repeated_passages(streams, least)
        # The row without a run tells how many streams there are.
        return pa.table({"host": pa.array([host] * (len(runs) + 1), pa.int64()), "article": pa.array([article] * (len(runs) + 1), pa.bool_()),
                         "run": pa.array([*runs.view(np.int64).tolist(), None], pa.int64()), "pages": pa.array([*n.tolist(), len(streams)], pa.int64())})

    # Dealt once: equal streams meet in one task, which counts them as one.
    counted = stored(page_streams(pages).join(size, "host").withColumn("shard", F.pmod(F.xxhash64("stream"), F.col("shards")))
                     .groupBy("host", "article", "shard").applyInArrow(find, "host long, article boolean, run long, pages long")
                     .groupBy("host", "article", "run").agg(F.sum("pages").alias("pages")), "repeated_runs")
    total = counted.where("run IS NULL").select("host", "article", F.col("pages").alias("total"))
    share = F.when(F.col("article"), ARTICLE_SHARE).otherwise(SHARE)
    common = (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= share * F.col("total"))
    return (counted.where("run IS NOT NULL").join(total, ["host", "article"]).where(common).groupBy("host")
            .agg(*[F.collect_list(F.when(F.col("article") == inside, F.col("run"))).alias(name) for name, inside in (("outside", False), ("inside", True))]))


def _covered(texts: list[str], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of a stream's texts repeated runs cover, all but one token at most, and the tokens of each text."""
    words = Words(*text_buffers(pa.array([" ".join(texts)])))
    runs, _ = words.shingles(RUN)
    covered = np.zeros(len(words.hashes) + 1, int)
    at = np.flatnonzero(np.isin(runs, repeated))
    np.add.at(covered, at, 1)
    np.add.at(covered, np.minimum(at + RUN, len(words.hashes)), -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    size = np.array([len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in texts], int)
    ends = np.cumsum(size)
    return total[ends] - total[ends - size] >= np.maximum(1, size - 1), size


def main_blocks(blocks: list, outside: np.ndarray, inside: np.ndarray) -> list[str]:
    """The texts of a page's main blocks, given the runs that its host repeats outside articles and within.

    The main text is the article or, where none is marked, the whole page, less the blocks
    that repeated runs cover.  Blocks in frames (menus, footers, adverts and the like) are not
    part of it.  An article that is repeated for the most part is a version of others, not
    one with notices in it, and stays whole.
    """
    around, article = _parts(blocks)
    if any(b[1] for b in blocks):
        if article and len(inside):
            gone, size = _covered(article, inside)
            if 2 * size[gone].sum() < size.sum():
                return [text for text, covered in zip(article, gone, strict=True) if not covered]
        return article
    gone = _covered(around, outside)[0] if around and len(outside) else np.zeros(len(around), bool)
    return [text for (text, _, frame), covered in zip(blocks, gone, strict=True) if not frame and not covered]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined in page order by newlines.  A page without main text, or with null
    html, has an empty text.  Pages of a host that show the same outside their articles count once as
    evidence of boilerplate there, and equal articles once as evidence of notices within articles, so a page
    stored several times loses nothing; null urls form one host.
    """
    @F.arrow_udf("string")
    def text(htmls: pa.Array, outside: pa.Array, inside: pa.Array) -> pa.Array:
        def keys(runs: pa.Scalar) -> np.ndarray:
            return np.array(runs.as_py() or [], np.int64).view(np.uint64)

        return pa.array(["\n".join(main_blocks(page_blocks(html.as_py() or ""), keys(a), keys(b)))
                         for html, a, b in zip(htmls, outside, inside, strict=True)], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    read = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))
    runs = stored(boilerplate_runs(read), "boilerplate_runs")
    few = (runs.agg(F.sum(F.size("outside") + F.size("inside"))).first()[0] or 0) <= BROADCAST_RUNS
    # Pages are parsed again here, which saves storing all their blocks.
    return read.join(F.broadcast(runs) if few else runs, "host", "left").select("page_id", "url", text("html", "outside", "inside").alias("text"))
