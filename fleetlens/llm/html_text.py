"""Main text of web pages by two passes over their blocks.

A page is cut into blocks, the runs of text between block-level tags. The
first pass decides what structure, links and stop words make plain: blocks in
menus, forms, adverts and the like are boilerplate, so are lists of links, and
running text with its share of stop words is content. The second pass gives
the short or unclear blocks in between the label of their nearest decided
neighbours. On a page without any running text that the first pass knows, as in a language
without a list of stop words or in a short notice, long blocks or whole sentences with few links take its place.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A tag, a comment, or another declaration. Quantifiers are possessive: no input makes the match backtrack.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*+\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)(?:\s*=\s*(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++))?")
_TOKEN = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")

RAW = frozenset("script style textarea title noscript template iframe svg math xmp object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head label menu nav option select".split())
# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "comments-open" tell the state of a page, not what the element is.
STATE_BEFORE = frozenset("has is no with without".split())
STATE_AFTER = frozenset("active closed disabled enabled hidden off on open".split())
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was we were which with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nicht "
    "oder sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il je la le les leur mais ne nous on ont ou par pas pour qui "
    "que sa se ses son sont sur un une vous "
    "al como con del el ella ellos era esta este han la las lo los más mi muy no nos o para pero por su sus una uno y".split()
)
MIN_CONTENT_CHARS = 70
MIN_STOP_DENSITY = 0.1
MAX_LINK_DENSITY = 0.5
_SENTENCE = re.compile(r"[.!?。！？…]['\"»”’)]*$")


@dataclass
class Block:
    """A run of text, the number of its characters inside links, and what surrounds it."""

    text: str
    link_chars: int
    links: int
    boilerplate: bool
    article: int


def _names_boilerplate(value: str) -> bool:
    """Whether a class, id or role names a part of the page around its text."""
    for name in value.split():
        words = _TOKEN.findall(name)
        state = len(words) > 1 and (words[0] in STATE_BEFORE or words[-1] in STATE_AFTER)
        if not state and not BOILERPLATE_NAMES.isdisjoint(words):
            return True
    return False


def _is_boilerplate(tag: str, attributes: str, in_article: bool, by_name: bool) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article") or not attributes.strip():
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if by_name and name in ("class", "id", "role") and _names_boilerplate(value):
            return True
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


def blocks(page: str, name_wrappers: bool = True) -> Iterator[Block]:
    """The blocks of a page with text in them, in page order.

    Without ``name_wrappers``, the names of elements count only inside an article or main element.
    """
    # Open elements: name, whether boilerplate surrounds the inside, number of the article or main element.
    open_: list[tuple[str, bool, int]] = [("", False, 0)]
    parts: list[str] = []
    link_chars = links = articles = at = 0
    in_link = False

    def flush() -> Iterator[Block]:
        nonlocal parts, link_chars, links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield Block(text, link_chars, links, open_[-1][1], open_[-1][2])
        parts, link_chars, links = [], 0, 0

    def add(text: str) -> None:
        nonlocal link_chars
        parts.append(text)
        if in_link:
            link_chars += len(text.strip())

    while True:
        start = page.find("<", at)
        add(page[at:] if start < 0 else page[at:start])
        if start < 0:
            break
        found = _MARKUP.match(page, start)
        if found is None:
            if not page[start + 1 : start + 2].isalpha():
                add("<")
                at = start + 1
                continue
            break  # the page ends inside a tag
        at = found.end()
        close, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in RAW:
            if not close and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            in_link = not close
            links += not close
        if tag in BLOCK:
            yield from flush()
        if close:
            if any(name == tag for name, _, _ in open_):
                if open_[-1][1] and tag not in BLOCK:
                    yield from flush()
                while open_.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag in BLOCK and open_[-1][0] == "p":
            open_.pop()  # a new block ends an open paragraph
        if tag == "li" and open_[-1][0] == "li":
            open_.pop()
        _, inside, article = open_[-1]
        bad = inside or _is_boilerplate(tag, attributes, article > 0, name_wrappers or article > 0)
        if tag in ("article", "main"):
            articles += 1
            article = articles
        if tag in BLOCK:
            open_.append((tag, bad, article))
        elif bad and not inside:
            yield from flush()
            open_.append((tag, bad, article))
    yield from flush()


def _first_pass(block: Block) -> bool | None:
    """Content, boilerplate, or None where the block alone doesn't tell."""
    n = len(block.text)
    if block.boilerplate:
        return False
    if block.link_chars > MAX_LINK_DENSITY * n and (block.links > 1 or not block.article):
        return False
    if n < MIN_CONTENT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    return True if stops >= MIN_STOP_DENSITY * max(1, len(words)) else None


def main_text(page: str | None) -> str:
    """Content blocks joined by line breaks; empty for a page without any.

    When nothing is left of a page with an article or main element, the names of the elements around it aren't believed.
    """
    found = list(blocks(page or ""))
    text = _content(found)
    if not text and any(b.article for b in found):
        text = _content(list(blocks(page or "", name_wrappers=False)))
    return text


def _first_labels(found: list[Block]) -> list[bool | None]:
    """Labels of the first pass, with the clearest of the unclear blocks as content if there is none."""
    labels = [_first_pass(b) for b in found]
    # Bytes, as scripts with many characters need fewer of them for a sentence.
    for clear in (lambda text: len(text.encode()) >= MIN_CONTENT_CHARS, _SENTENCE.search):
        if True not in labels:
            labels = [True if label is None and not b.links and clear(b.text) else label for b, label in zip(found, labels)]
    return labels


def _content(found: list[Block]) -> str:
    """The second pass.

    An unclear block looks for its nearest decided neighbours before and after
    it, inside its own article or main element if it has one. It is content
    when either is, and also when an article has no decided block at all.
    """
    labels = _first_labels(found)

    def nearest(order: range) -> list[bool | None]:
        near: list[bool | None] = [None] * len(found)
        last: dict[int, bool] = {}
        for i in order:
            near[i] = last.get(found[i].article)
            if labels[i] is not None and not (found[i].article and found[i].boilerplate):
                last[found[i].article] = labels[i]
        return near

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    kept = []
    for block, label, one, other in zip(found, labels, before, after):
        if label is None:
            label = bool(one or other) or (block.article > 0 and one is None and other is None)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column ``html_col`` by the page's main text in ``text_col``; a null page gives empty text.

    Other columns stay, but an input column named ``text_col`` is replaced. Each row stands alone.
    """
    keep = [c for c in pages.columns if c not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = pa.array([main_text(x.as_py()) for x in rows.column(html_col)], pa.string())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), texts], names=[*keep, text_col])

    carried = pages.select(*keep, html_col)
    schema = T.StructType([*carried.select(*keep).schema.fields, T.StructField(text_col, T.StringType())])
    return carried.mapInArrow(run, schema)


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page of ``folder``."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return texts.selectExpr("page_id", "url", "text", "CAST(char_length(text) AS BIGINT) AS n_chars")
