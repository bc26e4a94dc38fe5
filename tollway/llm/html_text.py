"""Main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of leaf blocks: the text between two block-level tags.
Each block has features from the tags and class names above it and from its
own text. The field labels the whole sequence at once, main text or not, with
weights for features and for changes from block to block, and the best sequence
is found by the Viterbi algorithm.

It is trained on pages that label themselves: an article or main element says
where the text is. Each of them is used three times: as it is, without the
features that tell of such elements, and without those of any tag, so that
pages built in other ways are handled too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import hashed_sample, pages
from .text_arrays import text_slices

# The field is trained on at most this many self-labelled pages, picked by a hash of their ids.
TRAINING_PAGES = 200
_TRAINING_BLOCKS = 64

# Elements whose text is never shown as part of a page's text.
UNREAD_TAGS = frozenset("head iframe noscript object script style svg template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form menu nav select textarea".split())
# Words in class names and ids that tell what an element holds.
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
ASIDE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs consent cookie cookies footer form login menu modal nav navbar navigation newsletter notice notices "
    "pagination popup search share sharing sidebar signup social subscribe toolbar widget".split()
)
# The same for text that others wrote, which can be an article element of its own.
FOREIGN_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments disqus promo related replies reply respond sponsor sponsored".split()
)
# A name that starts so, like has-sidebar, tells what stands elsewhere on the page.
ELSEWHERE_WORDS = frozenset("has hide is no show with without".split())

FEATURES = (
    "always", "in_aside", "in_content", "in_neither", "paragraph", "heading", "list_item", "cell",
    "under_5_words", "under_15_words", "over_40_words", "mostly_links", "ends_sentence", "first_block", "last_block",
)
_PLACE, _TAGS = slice(1, 4), slice(4, 8)
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A leaf block: its text with single spaces, the tag it stands in, and what is known of the elements above."""

    text: str
    tag: str
    aside: bool
    content: bool
    linked: int


class BlockReader(HTMLParser):
    """Splits a page into leaf blocks, whatever tags are missing or crossed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, whether in an aside by its tag or foreign, whether only by a name, whether in content.
        self._open: list[tuple[str, bool, bool, bool]] = []
        self._parts: list[str] = []
        self._linked = 0
        self._unread = 0
        self._links = 0

    @classmethod
    def read(cls, html: str) -> list[Block]:
        reader = cls()
        reader.feed(html)
        reader.close()
        reader._end_block()
        return reader.blocks

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                tag = next((t for t, *_ in reversed(self._open) if t not in INLINE_TAGS), "")
                _, aside, named, content = self._open[-1] if self._open else ("", False, False, False)
                self.blocks.append(Block(text, tag, aside or named, content, self._linked))
            self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            if tag == "body":
                # A page can leave out the end of its head.
                self.handle_endtag("head")
            if tag == "p" and "p" in (t for t, *_ in self._open[-4:]):
                while self._open.pop()[0] != "p":
                    pass
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, aside, named, content = self._open[-1] if self._open else ("", False, False, False)
        if tag not in ("html", "body"):
            words: set[str] = set()
            for name, value in attrs:
                if name in ("class", "id", "role", "itemprop") and value:
                    for part in value.split():
                        found = [w.lower() for w in _NAME_WORDS.findall(part)]
                        words.update(found if found and found[0] not in ELSEWHERE_WORDS else ())
                elif name == "hidden":
                    aside = True
            aside = aside or tag in ASIDE_TAGS or bool(words & FOREIGN_WORDS)
            # An article or main element holds content whatever it and the elements around it are called.
            named = tag not in CONTENT_TAGS and (named or bool(words & ASIDE_WORDS) or (not content and (tag == "header" or "header" in words)))
            content = content or tag in CONTENT_TAGS or bool(words & CONTENT_WORDS)
        self._open.append((tag, aside, named, content))
        self._unread += tag in UNREAD_TAGS
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        if any(t == tag for t, *_ in reversed(self._open)):
            closed = ""
            while closed != tag:
                closed = self._open.pop()[0]
                self._unread -= closed in UNREAD_TAGS
                self._links -= closed == "a"

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block, each 0 or 1."""
    rows = []
    for at, b in enumerate(blocks):
        n = b.text.count(" ") + 1
        rows.append(
            (
                1, b.aside, b.content and not b.aside, not (b.aside or b.content),
                b.tag == "p", b.tag in _HEADINGS, b.tag in ("li", "dd", "dt"), b.tag in ("td", "th"),
                n < 5, n < 15, n > 40, 2 * b.linked > len(b.text), b.text[-1] in ".!?:;\"')", at == 0, at == len(blocks) - 1,
            )
        )
    return np.array(rows, dtype=float).reshape(len(blocks), len(FEATURES))


@dataclass
class TextField:
    """Weights of the field: what each feature says for main text, and what each change between neighbours is worth."""

    features: np.ndarray
    changes: np.ndarray

    def main_blocks(self, features: np.ndarray) -> list[bool]:
        """The most likely labelling of a page's blocks."""
        scores = (features @ self.features).tolist()
        (stay_out, go_in), (go_out, stay_in) = self.changes.tolist()
        out, inside = 0.0, 0.0
        back = []
        for at, score in enumerate(scores):
            if at:
                back.append((go_out + inside > stay_out + out, stay_in + inside >= go_in + out))
                out, inside = max(stay_out + out, go_out + inside), max(go_in + out, stay_in + inside)
            inside += score
        label = inside > out
        labels = [label] if scores else []
        for from_in in reversed(back):
            label = from_in[label]
            labels.append(label)
        return labels[::-1]


def _prior() -> np.ndarray:
    weights = np.zeros(len(FEATURES))
    for name, weight in (("in_aside", -4), ("in_content", 4), ("under_5_words", -1), ("over_40_words", 1), ("mostly_links", -2), ("ends_sentence", 1.5)):
        weights[FEATURES.index(name)] = weight
    return weights


def fit_field(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 250, pull: float = 0.02) -> TextField:
    """The most likely weights for labelled ``sequences`` of features, given a normal prior around plain expectations.

    The gradient is what was seen minus what the field expects, by the forward
    and backward sums over all labellings. Without sequences the prior is the answer.
    """
    weights, changes = _prior(), np.zeros((2, 2))
    if not sequences:
        return TextField(weights, changes)
    sequences = [(x[i : i + _TRAINING_BLOCKS], y[i : i + _TRAINING_BLOCKS]) for x, y in sequences for i in range(0, len(x), _TRAINING_BLOCKS)]
    n, most = len(sequences), max(len(x) for x, _ in sequences)
    x, y, real = np.zeros((n, most, len(FEATURES))), np.zeros((n, most), dtype=int), np.zeros((n, most), dtype=bool)
    for row, (features, labels) in enumerate(sequences):
        x[row, : len(features)], y[row, : len(labels)], real[row, : len(labels)] = features, labels, True
    both = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][both], y[:, 1:][both]), 1)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, steps + 1):
        node = np.stack([np.zeros((n, most)), x @ weights], axis=2)
        forward, backward = np.zeros((n, most, 2)), np.zeros((n, most, 2))
        forward[:, 0] = node[:, 0]
        for t in range(1, most):
            forward[:, t] = node[:, t] + np.logaddexp(*(forward[:, t - 1, i, None] + changes[i] for i in (0, 1)))
        for t in range(most - 2, -1, -1):
            ahead = backward[:, t + 1] + node[:, t + 1]
            backward[:, t] = np.where(real[:, t + 1, None], np.logaddexp(*(ahead[:, j, None] + changes[:, j] for j in (0, 1))), 0)
        joint = forward + backward
        total = np.logaddexp(joint[..., 0], joint[..., 1])
        inside = np.exp(joint[..., 1] - total)
        pair = forward[:, :-1, :, None] + changes + (backward + node)[:, 1:, None, :]
        expected = (np.exp(pair - total[:, :-1, None, None]) * both[..., None, None]).sum(axis=(0, 1))
        gradients = [
            ((y - inside) * real).reshape(-1) @ x.reshape(-1, len(FEATURES)) / n - pull * (weights - _prior()),
            (seen - expected) / n - pull * changes,
        ]
        for w, g, m, v in zip((weights, changes), gradients, moments[::2], moments[1::2]):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.1 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return TextField(weights, changes)


def train_field(pages: DataFrame) -> TextField:
    """A field trained on those of ``pages`` that have an article or main element."""
    labelled = hashed_sample(pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")), "page_id", TRAINING_PAGES)
    sequences = []
    for row in labelled.select("html").toLocalIterator():
        blocks = BlockReader.read(row["html"])
        if blocks:
            features = block_features(blocks)
            inside = np.array([b.content and not b.aside for b in blocks], dtype=int)
            plain = features.copy()
            plain[:, _PLACE] = [0, 0, 1]
            bare = plain.copy()
            bare[:, _TAGS] = 0
            sequences += [(features, inside), (plain, inside), (bare, inside)]
    return fit_field(sequences)


def extract_text(pages: DataFrame, field: TextField) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars.

    ``text`` holds the main blocks in page order, one per line, with character
    references decoded and white space made single spaces. A null or empty
    page, or one without main text, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = []
                for html in part.column("html").to_pylist():
                    blocks = BlockReader.read(html or "")
                    chosen = field.main_blocks(block_features(blocks))
                    texts.append("\n".join(b.text for b, main in zip(blocks, chosen) if main))
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = pages(spark, root)
    return extract_text(found, train_field(found))
