"""Main text of web pages by a chain model over their blocks.

A page is cut into leaf blocks, the stretches of text between block-level
tags.  A conditional random field labels the blocks as main text or not, from
the tags and names that enclose a block and from its own text, and Viterbi
decoding picks the most probable labels of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import pages
from teleflow.llm.crf import ChainModel, train, viterbi
from teleflow.llm.labelled_pages import MAIN_TEXT, labelled_pages

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is never shown as text of the page.
HIDDEN_TAGS = (
    "script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video|datalist"
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of these kinds closes an open one of the same group.
CLOSES = {tag: "li" for tag in ["li"]} | {tag: "dt dd" for tag in ["dt", "dd"]} | {
    tag: "td th" for tag in ["td", "th"]
} | {"tr": "tr td th", "option": "option"}
CLOSES = {tag: frozenset(names.split()) for tag, names in CLOSES.items()}
CONTAINERS = frozenset("ul ol dl table body html div section article main".split())
# Elements that a page has once or twice and that few of its other parts hold.
LANDMARKS = frozenset(["main", "nav"])

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# Attributes up to a closing slash; a slash that ends an unquoted value belongs to the value.
_ATTRIBUTES_TO_SLASH = r"""(?:[^>"'=/]++|/(?!>)|=\s*+[^\s>"']++|=|"[^"]*+"|'[^']*+')*+"""
# A longer name, as in <video-player>, is another element.
_NAME_END = r"(?=[ \t\n\f\r/>])"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math){_NAME_END}{_ATTRIBUTES_TO_SLASH}/>"
    rf"|<({HIDDEN_TAGS}){_NAME_END}{_ATTRIBUTES}>(?:.*?</\1\s*>|.*\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _element_features(tag: str, attributes: str) -> tuple[str, ...]:
    words = {f"<{tag}>"}
    # Names of the page itself tell which parts it has, as in "comments-open", not what a block is.
    for values in NAMES.findall(attributes) if tag not in ("html", "body") else []:
        words.update(f".{word.lower()[:7]}" for word in NAME_WORDS.findall("".join(values)))
    return tuple(sorted(words))


@dataclass(slots=True)
class _Element:
    """A block-level element, the number of the one around it, and what it holds."""

    tag: str
    around: int
    own: tuple[str, ...]
    chars: int = 0
    frames: bool = False


def _enclosing_features(elements: list[_Element]) -> list[tuple[str, ...]]:
    """For each element, the features of itself and of all elements around it.

    Elements that hold the landmarks of a page or most of its text are frames.
    Their names have weights of their own: a form around a whole page says
    something else than a form within it.
    """
    for element in reversed(elements[1:]):
        around = elements[element.around]
        around.chars += element.chars
        around.frames |= element.frames or element.tag in LANDMARKS
    features: list[tuple[str, ...]] = [()]
    for element in elements[1:]:
        frame = element.frames or 2 * element.chars > elements[0].chars
        own = [f"frame {name}" for name in element.own] if frame else element.own
        around = features[element.around]
        features.append(around + tuple(name for name in own if name not in around))
    return features


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """Text, features of the enclosing elements and share of link text of each leaf block."""
    blocks: list[tuple[str, int, float]] = []
    parts: list[str] = []
    linked = 0
    # The first element stands for the whole page; the stack holds numbers of open elements.
    elements = [_Element("", 0, ())]
    stack = [0]

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1], min(1.0, linked / len(text))))
            elements[stack[-1]].chars += len(text)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if link_depth:
            linked += len(text)

    at = link_depth = 0
    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[2], found[3], found[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag == "a":
            link_depth = 0 if closing else 1
        if tag not in BLOCK_TAGS:
            continue
        close_block()
        if tag in VOID_TAGS:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        if elements[stack[-1]].tag == "p":
            stack.pop()
        closes = CLOSES.get(tag, ())
        for depth in range(len(stack) - 1, 0, -1):
            if elements[stack[depth]].tag in closes:
                del stack[depth:]
                break
            if elements[stack[depth]].tag in CONTAINERS:
                break
        elements.append(_Element(tag, stack[-1], _element_features(tag, attributes)))
        stack.append(len(elements) - 1)
    add(page[at:])
    close_block()
    features = _enclosing_features(elements)
    return [(text, features[element], links) for text, element, links in blocks]


def text_features(text: str, linked: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        f"words {min(words.bit_length(), 6)}",
        f"links {round(linked * 3)}",
        "sentence" if text[-1] in ".!?:;\"'”»)" else "no sentence",
        "rights" if "©" in text or "All rights" in text else "no rights",
    )


@cache
def page_model() -> ChainModel:
    """The model trained on the labelled pages; the same in every task."""
    chains = []
    for page in labelled_pages():
        chain = [
            (["any", *around, *text_features(text.replace(MAIN_TEXT, ""), linked)], int(MAIN_TEXT in text))
            for text, around, linked in page_blocks(page)
        ]
        if chain:
            chains.append(chain)
    return train(chains)


def main_text(page: str, model: ChainModel, known: dict) -> str:
    """Main blocks of a page joined by blank lines; ``known`` keeps scores of features met before."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    scores = np.empty(len(blocks))
    for i, (text, around, linked) in enumerate(blocks):
        total = model.weights["any"]
        for features in (around, text_features(text, linked)):
            if features not in known:
                if len(known) > 100_000:
                    known.clear()
                known[features] = sum(model.weights.get(name, 0.0) for name in features)
            total += known[features]
        scores[i] = total
    labels = viterbi(scores, model.pairs)
    return "\n\n".join(text for (text, _, _), label in zip(blocks, labels) if label)


def extract_text(page_table: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A null page has an empty text.  Repeated rows each give one row, and an
    empty table gives none.
    """
    model = page_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = [main_text(page.as_py() or "", model, known) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return page_table.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(pages(spark, tables_dir))
