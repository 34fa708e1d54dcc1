"""Main text of web pages: a recurrent network decides block by block what belongs to the article.

A page is read as its sequence of text blocks.  Each block is described by the elements around it
(its tag path with their class, id and role names), by its hashed words, and by its length and links.  A
bidirectional LSTM labels all blocks of a page together, so that a block's neighbours count too.

The network is fitted on a bounded sample of the pages.  Pages whose markup names their parts
label their own blocks.  Beside them it learns from the sample's sentences put into many other
page layouts, with and without telling names, so that it also knows pages of another make.
"""

from __future__ import annotations

import pickle
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.llm.sequence_labeller import SequenceLabeller
from tablemill.llm.storage import read_table
from tablemill.llm.wordhash import Words, text_bytes

#: The network is fitted on this many pages, or on fewer once they hold so many characters.
FITTED_PAGES, FITTED_CHARS = 300, 8 << 20

#: Pages are labelled together until they have this many blocks.
LABELLED_BLOCKS = 1 << 12

#: Elements that stand inside a line of text; every other element begins a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
SILENT = set("audio button canvas iframe noscript object script select style svg template textarea title video".split())
#: Those of them that reach to the end of the page where their end is missing.
RAW = set("iframe script style textarea title".split())

#: Parts of a page besides its article: the element made for each, and names that pages give to it.
OTHER_PARTS = {
    "menu": ("nav", "menu nav navbar navigation breadcrumb breadcrumbs toolbar tabs pagination pager skip"),
    "header": ("header", "header masthead top topbar branding logo tagline"),
    "footer": ("footer", "footer copyright bottom legal colophon imprint"),
    "sidebar": ("aside", "aside sidebar side widget related recommended trending popular tags share social teaser"),
    "notice": ("div", "notice cookie cookies consent alert popup modal overlay banner gdpr newsletter subscribe paywall"),
    "advert": ("div", "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion adsense"),
    "form": ("form", "form search login signup register contact feedback"),
    "comments": ("section", "comments comment commentlist reply replies discussion disqus respond reader"),
}
ARTICLE_NAMES = "article main content post entry story text body".split()
PLAIN_NAMES = "page wrapper container inner row col box block section group".split()
_ELEMENTS = "html div section p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 table tr td th pre blockquote figure figcaption a b " \
            "strong em span".split()

_OTHER_NAMES = {name for element, names in OTHER_PARTS.values() for name in [element, *names.split()]} - {"div", "section"}
#: Place of each known name in a path vector; other names share the places behind.
_PLACES = {name: place for place, name in enumerate(sorted({*_OTHER_NAMES, *ARTICLE_NAMES, *PLAIN_NAMES, *_ELEMENTS}))}
_SHARED = 32
PATH_SIZE, WORDS_SIZE = -(-(len(_PLACES) + _SHARED) // 8) * 8, 128
FEATURES = PATH_SIZE + WORDS_SIZE + 4


# --- blocks ------------------------------------------------------------------------------

#: A comment, a declaration, or a tag with its attributes.  Each may be cut off by the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|/(?![a-zA-Z])[^>]*+(?:>|\Z)
    |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z))""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@lru_cache(maxsize=1 << 14)
def _path_bits(tag: str, names: str) -> int:
    bits = 0
    for name in {tag, *re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())}:
        place = _PLACES.get(name, len(_PLACES) + zlib.crc32(name.encode()) % _SHARED)
        bits |= 1 << place
    return bits


class PageBlocks:
    """Text blocks of a page in order: their text, path bits and share of text inside links.

    White space inside a block becomes one space, and empty blocks are left out.  Elements
    that a page does not close end with the element around them.
    """

    def __init__(self, html: str):
        self.texts, self.paths, self.linked = [], [], []
        self._open, self._opened = [("", 0, False)], Counter()
        self._pieces, self._bits, self._links = [], -1, 0
        at, unended = 0, set()
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._text(html[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag not in INLINE:
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
            if closing:
                self._close(tag)
            elif tag in SILENT:
                # Nothing but its own end counts inside it.
                end = None if tag in unended else re.compile(f"</{tag}(?![^\\s/>])", re.I).search(html, at)
                if end:
                    at = end.start()
                elif tag in RAW:
                    at = len(html)
                else:
                    unended.add(tag)
            elif tag not in VOID:
                if tag not in INLINE:
                    self._close("p")
                _, bits, link = self._open[-1]
                names = " ".join(_NAMES.findall(attributes)) if attributes else ""
                self._open.append((tag, bits | _path_bits(tag, names), link or tag == "a"))
                self._opened[tag] += 1
        self._text(html[at:])
        self._end_block()

    def _text(self, data: str) -> None:
        if data.isspace():
            self._pieces.append(" ")
        elif data:
            _, bits, link = self._open[-1]
            self._pieces.append(unescape(data) if "&" in data else data)
            self._bits &= bits
            self._links += len(data) if link else 0

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.texts.append(text)
                self.paths.append(max(self._bits, 0))
                self.linked.append(min(self._links / len(text), 1.0))
            self._pieces, self._bits, self._links = [], -1, 0

    def _close(self, tag: str) -> None:
        while self._opened[tag]:
            closed = self._open.pop()[0]
            self._opened[closed] -= 1
            if closed == tag:
                break


def block_vectors(texts: list[str], paths: list[int], linked: list[float]) -> np.ndarray:
    """One row per block: its path, its share of each hashed word, its length and its links."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    if not texts:
        return rows
    packed = np.frombuffer(b"".join(bits.to_bytes(PATH_SIZE // 8, "little") for bits in paths), np.uint8)
    rows[:, :PATH_SIZE] = np.unpackbits(packed.reshape(len(texts), -1), axis=1, bitorder="little")
    words = Words(*text_bytes(pa.array(texts)))
    counts = np.diff(words.bounds)
    block = np.repeat(np.arange(len(texts)), counts)
    slots = (words.hashes % np.uint64(WORDS_SIZE)).astype(np.int64)
    shares = np.bincount(block * WORDS_SIZE + slots, minlength=len(texts) * WORDS_SIZE).reshape(len(texts), -1)
    rows[:, PATH_SIZE:-4] = shares / np.maximum(counts, 1)[:, None]
    rows[:, -4] = np.log1p(counts) / 3
    rows[:, -3] = linked
    rows[:, -2] = [text[-1] in ".!?…:\"”»" for text in texts]
    rows[:, -1] = [text[0] in "©" for text in texts]
    return rows


# --- pages to learn from -------------------------------------------------------------------

_OTHER_BITS = sum(1 << _PLACES[name] for name in _OTHER_NAMES)
_ARTICLE_BITS = sum(1 << _PLACES[name] for name in ("article", "main"))


def named_parts(page: PageBlocks) -> np.ndarray | None:
    """Which blocks the page's own markup puts into its article; None if it names no article."""
    inside = np.array([bool(bits & _ARTICLE_BITS) and not bits & _OTHER_BITS for bits in page.paths])
    return inside if inside.any() else None


class LayoutWriter:
    """Writes pages in random layouts from given sentences, and which of their blocks are article text."""

    def __init__(self, sentences: list[str], seed: int = 0):
        self._rng, self._sentences = random.Random(seed), sentences
        self._html, self._labels = [], []

    def page(self) -> tuple[str, list[bool]]:
        rng, self._html, self._labels = self._rng, [], []
        around = lambda kinds, most: [rng.choice(kinds) for _ in range(rng.randint(0, most))]
        self._open_plain()
        for kind in [*around(["notice", "advert"], 1), *around(["header", "menu"], 3), *around(["advert", "sidebar", "form"], 2)]:
            self._part(kind)
        self._article()
        for kind in [*around(["comments", "sidebar", "form", "advert", "menu"], 3), *around(["notice"], 1),
                     *around(["footer"], 2)]:
            self._part(kind)
        return "".join(self._html), self._labels

    def _words(self, most: int) -> str:
        words = self._rng.choice(self._sentences).split()
        begin = self._rng.randrange(len(words))
        return " ".join(words[begin:begin + self._rng.randint(1, most)])

    def _block(self, tag: str, text: str, label: bool, link: bool = False) -> None:
        text = escape(text)
        self._html.append(f"<{tag}>{f'<a href=x>{text}</a>' if link else text}</{tag}>")
        self._labels.append(label)

    def _open_plain(self) -> None:
        for _ in range(self._rng.randint(0, 2)):
            self._html.append(f'<div class="{self._rng.choice(PLAIN_NAMES)}">')

    def _tag(self, element: str, names: list[str]) -> str:
        """An opening tag that names a part by its element, by a class or id, or by both."""
        rng = self._rng
        named = rng.random()
        name = rng.choice(names)
        if rng.random() < 0.4:
            name = rng.choice([f"{rng.choice(PLAIN_NAMES)}-{name}", f"{name}-{rng.choice(PLAIN_NAMES)}", f"x{rng.randrange(99)} {name}"])
        kind = element if named < 0.6 else rng.choice(["div", "section"])
        return f'<{kind} {rng.choice(["class", "id"])}="{name}">' if named > 0.3 or kind in ("div", "section") else f"<{kind}>"

    def _part(self, kind: str) -> None:
        rng = self._rng
        element, names = OTHER_PARTS[kind]
        listed = kind in ("menu", "sidebar", "footer") and rng.random() < 0.7
        # Only a list of links is told from an article without any name.
        opened = "<div>" if listed and rng.random() < 0.2 else self._tag(element, names.split())
        self._html.append(opened)
        if kind in ("sidebar", "form", "comments", "header") and rng.random() < 0.5:
            self._block(rng.choice(["h2", "h3", "h4", "div"]), self._words(4), False)
        if listed:
            for _ in range(rng.randint(2, 9)):
                self._block("li", self._words(4), False, link=True)
        elif kind == "comments":
            for _ in range(rng.randint(1, 5)):
                self._html.append(rng.choice(["<div>", "<article>", "<li>"]))
                self._block(rng.choice(["h4", "div"]), self._words(2), False)
                for _ in range(rng.randint(1, 2)):
                    self._block("p", rng.choice(self._sentences), False)
        else:
            for _ in range(rng.randint(1, 3)):
                text = self._words(8) if kind in ("header", "form") else rng.choice(self._sentences)
                self._block(rng.choice(["p", "div"]), ("© " if kind == "footer" and rng.random() < 0.5 else "") + text, False)
        self._html.append(f"</{re.match('<([a-z]+)', opened)[1]}>")

    def _article(self) -> None:
        rng = self._rng
        opened = "<div>" if rng.random() < 0.15 else self._tag(rng.choice(["article", "main"]), ARTICLE_NAMES)
        self._html.append(opened)
        if rng.random() < 0.8:
            self._block("h1", self._words(10), True)
        for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
            kind = rng.random()
            if kind < 0.75:
                self._block("p", rng.choice(self._sentences), True)
            elif kind < 0.82:
                self._block(rng.choice(["h2", "h3"]), self._words(6), True)
            elif kind < 0.92:
                for _ in range(rng.randint(1, 4)):
                    self._block(rng.choice(["li", "blockquote", "td", "pre", "div"]), self._words(20), True)
            else:
                self._part(rng.choice(["advert", "sidebar", "notice", "form"]))
        self._block("p", rng.choice(self._sentences), True)
        if rng.random() < 0.2:
            self._part("comments")
        self._html.append(f"</{re.match('<([a-z]+)', opened)[1]}>")


def fit_labeller(htmls: list[str], layouts: int = 900, seed: int = 0) -> SequenceLabeller:
    """Fit the network on pages that name their parts and on ``layouts`` written ones."""
    pages = [PageBlocks(html) for html in htmls]
    sentences = sorted({text for page in pages for text in page.texts})
    if not sentences:
        return SequenceLabeller(FEATURES, seed=seed)
    examples = [(page, named_parts(page)) for page in pages]
    writer = LayoutWriter(sentences, seed)
    for _ in range(layouts):
        html, labels = writer.page()
        examples.append((PageBlocks(html), np.array(labels)))
    examples = [(block_vectors(page.texts, page.paths, page.linked), labels.astype(np.float32))
                for page, labels in examples if labels is not None]
    return SequenceLabeller(FEATURES, seed=seed).fit(*zip(*examples))


# --- extraction --------------------------------------------------------------------------

def extract(labeller: SequenceLabeller, htmls: list[str]) -> list[str]:
    """Main text of each page: its article blocks, one a line."""
    pages = [PageBlocks(html) for html in htmls]
    joined = [[item for page in pages for item in getattr(page, name)] for name in ("texts", "paths", "linked")]
    lengths = np.array([len(page.texts) for page in pages])
    chosen = labeller.probabilities(block_vectors(*joined), lengths) >= 0.5
    return ["\n".join(text for text, keep in zip(page.texts, part.tolist()) if keep)
            for page, part in zip(pages, np.split(chosen, np.cumsum(lengths)[:-1]))]


def _extract(labeller: SequenceLabeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column("html")
            # About 50 characters of HTML or more stand for a block.
            sizes = np.cumsum([len(page.as_py() or "") for page in html])
            parts = np.searchsorted(sizes, np.arange(0, sizes[-1] + 1 if len(sizes) else 0, 50 * LABELLED_BLOCKS))
            for low, high in zip(parts, [*parts[1:], batch.num_rows]):
                if high > low:
                    texts = extract(labeller, [page.as_py() or "" for page in html[low:high]])
                    part = batch.slice(low, high - low)
                    yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                     names=["page_id", "url", "text"])
    return run


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    htmls, size = [], 0
    for html in (row.as_py() for batch in batches for row in batch.column("html")):
        if size < FITTED_CHARS:
            htmls.append(html)
            size += len(html)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_labeller(htmls))])], names=["labeller"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Every page's main text: ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a block is one space, and blocks are
    joined by line breaks.  A null or empty page and a page without an article have an empty text.
    Repeated rows each give a row.  One task fits the network, on the pages that come first by a
    hash of their ids.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    sample = pages.where("html <> ''").orderBy(F.xxhash64("page_id"), F.xxhash64("html")).limit(FITTED_PAGES)
    fitted = sample.select("html").coalesce(1).mapInArrow(_fit, "labeller binary").first()
    labeller = pickle.loads(fitted.labeller) if fitted else fit_labeller([])
    return pages.mapInArrow(_extract(labeller), "page_id long, url string, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return page_texts(read_table(spark, data_dir, "pages"))
