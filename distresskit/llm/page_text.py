"""The main text of web pages, by a recurrent labeller that reads all blocks of a page.

A page is cut into leaf blocks: stretches of text between block-level tags. Each
block has a vector of its tag path (names, classes and ids of the elements
around it), of its words, and of a few sizes. A bidirectional LSTM reads the
blocks in order, so each is judged in the light of the whole page.

The labeller learns from pages themselves. Where elements around a block are
named for what they hold, as ``article``, ``nav`` or ``comments`` are, the name
is the label. Blocks under other names are put into training pages as well, so
that the labeller knows names that the sample happens to lack.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.arrays import text_blocks, words
from distresskit.llm.recurrent import Adam, Weights, new_weights, predict, slopes

TRAINING_PAGES = 400
TRAINING_BLOCKS, TRAINING_CHARS = 200, 5000  # the labeller learns from this many blocks in a row of a page, and characters of a block
PATH_WIDTH, WORD_WIDTH, HIDDEN = 128, 32, 16
STEP_BLOCKS = 30_000  # of all pages that are labelled side by side, with padding

MAIN_NAMES = frozenset("article main content post entry story body-text article-body post-content entry-content".split())
OTHER_NAMES = frozenset(
    "nav menu navigation navbar breadcrumb header masthead footer aside sidebar widget form search login newsletter subscribe notice cookie cookies consent banner popup modal "
    "ad ads advert advertisement sponsor sponsored promo comment comments respond disqus share social related recommended tags pagination copyright".split()
)

# Elements that never show text, elements that hold blocks, and those that are blocks themselves.
# All that a head may hold is hidden by itself; anything else begins the body, with or without </head>.
_HIDDEN = "script|template|svg|iframe|textarea"
_HIDDEN_IF_ENDED = frozenset(("object", "select"))  # without an end tag, what follows is part of the page
_HIDDEN_IN_HEAD = "title|style|noscript"  # without an end tag of their own, they end with the head
_HOLDERS = frozenset("html body div section article main nav header footer aside ul ol dl table tbody thead tfoot tr form fieldset figure blockquote details dialog menu search address".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary legend label button option hr".split())
_TAG = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<svg(?=[\s/])[^>]*+(?<=/)>|<({_HIDDEN})(?=[\s/>])[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<({_HIDDEN_IN_HEAD})(?=[\s/>])[^>]*+(?:>|\Z).*?(?:</\2\s*>|(?=</head\s*>)|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[a-zA-Z/!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Block(NamedTuple):
    """A stretch of text: the names around it, its own tag, and the share of characters in links."""

    text: str
    names: tuple[str, ...]
    tag: str
    linked: float


@lru_cache(maxsize=4096)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = (name for m in _NAMED.finditer(attributes) for name in "".join(x or "" for x in m.groups()).lower().split())
    return (tag, *found)


def leaf_blocks(page: str) -> list[Block]:
    """Cut a page into blocks of visible text, with references decoded and white space as single spaces."""
    blocks: list[Block] = []
    around: list[tuple[str, ...]] = []
    parts: list[str] = []
    at, tag, links, linked = 0, "", 0, 0
    never_ended: set[str] = set()

    def close() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
            if text:
                blocks.append(Block(text, tuple(n for names in around for n in names), tag, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    for m in _TAG.finditer(page):
        if m.start() < at:  # inside a hidden element
            continue
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * bool(links)
        at = m.end()
        if m[1] or m[2]:
            close()
            continue
        if not m[4]:
            continue
        name, ending = m[4].lower(), bool(m[3])
        if name in _HIDDEN_IF_ENDED:
            end = None if ending or name in never_ended else re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if end:
                close()
                at = end.end()
            else:
                never_ended.add(name)
        elif name == "a":
            links = not ending
        elif name == "br":
            parts.append(" ")
        elif name in _HOLDERS:
            close()
            tag, links = "", 0
            if not ending:
                around.append(_names(name, m[5]))
            elif any(x[0] == name for x in around):
                while around.pop()[0] != name:
                    pass
        elif name in _BLOCKS:
            close()
            tag = "" if ending else name
    parts.append(page[at:])
    close()
    return blocks


def _is_named(names: tuple[str, ...], among: frozenset[str]) -> bool:
    return any(n in among or any(part in among for part in re.split("[-_]", n)) for n in names if n not in ("html", "body"))


def seed_label(block: Block) -> bool:
    """Whether a block belongs to the main text, by the names around it, or else by its look."""
    if _is_named(block.names, OTHER_NAMES):
        return False
    return _is_named(block.names, MAIN_NAMES) or (block.linked < 0.5 and (block.tag in ("h1", "p") or len(block.text) > 80))


@lru_cache(maxsize=65536)
def _place(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_WIDTH


def vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block: its path, its words and its sizes."""
    rows, n = np.zeros((len(blocks), PATH_WIDTH + WORD_WIDTH + 3), np.float32), len(blocks)
    path = [(i, _place(name)) for i, b in enumerate(blocks) for name in (*b.names, f"<{b.tag}>")]
    if path:
        rows[tuple(np.array(path).T)] = 1
    for row, offsets, data in text_blocks(pa.array([b.text for b in blocks], pa.string())):
        hashes, _, _, before = words(offsets, data)
        owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
        counts = np.bincount(owner * WORD_WIDTH + (hashes % np.uint64(WORD_WIDTH)).astype(np.int64), minlength=(len(before) - 1) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
        rows[row : row + len(counts), PATH_WIDTH : PATH_WIDTH + WORD_WIDTH] = counts / np.maximum(1, np.diff(before))[:, None]
    rows[:, -3] = [np.log1p(len(b.text)) / 8 for b in blocks]
    rows[:, -2] = [b.linked for b in blocks]
    rows[:, -1] = [b.text[-1] in ".!?" for b in blocks]
    return rows[:n]


def _part(blocks: list[Block], rng: np.random.Generator, most: int = 40) -> list[Block]:
    """A short run of a page's blocks, often at its beginning or end: long main texts would outnumber all else."""
    beyond = len(blocks) - most
    if beyond <= 0:
        return blocks
    first = (0, beyond, int(rng.integers(beyond)))[rng.integers(3)]
    return blocks[first : first + most]


def _varied(blocks: list[Block], others: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool]]:
    """A training page: groups of other text under names of their kind put in, and some names of the page exchanged."""
    labels = [seed_label(b) for b in blocks]
    main, other = sorted(MAIN_NAMES), sorted(OTHER_NAMES)
    if rng.random() < 0.5:  # the main text under another name
        name = main[rng.integers(len(main))]
        blocks = [b._replace(names=tuple("div" if n in ("article", "main") else n for n in b.names) + (name,)) if y else b for b, y in zip(blocks, labels)]
    for _ in range(rng.integers(0, 4)):
        name, at = other[rng.integers(len(other))], int(rng.integers(len(blocks) + 1))
        names = blocks[at - 1].names if at and rng.random() < 0.5 else ("html", "body")
        group = [others[i]._replace(names=(*names, "div", name)) for i in rng.integers(len(others), size=rng.integers(1, 5))]
        blocks, labels = blocks[:at] + group + blocks[at:], labels[:at] + [False] * len(group) + labels[at:]
    return blocks, labels


def _side_by_side(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, 1
    return x, mask


def train_labeller(pages: list[list[Block]], steps: int = 240, batch: int = 32, rate: float = 0.01, seed: int = 7) -> Weights:
    """Train the labeller on the blocks of sample pages; the same pages in the same order give the same weights."""
    rng = np.random.default_rng(seed)
    weights = new_weights(PATH_WIDTH + WORD_WIDTH + 3, HIDDEN, rng)
    if not pages:
        return weights
    adam, every = Adam(weights, rate), [b for page in pages for b in page]
    for step in range(steps):
        adam.rate = rate * (1 - step / steps) + rate / 20
        chosen = [_varied(_part(pages[i], rng), every, rng) for i in rng.integers(len(pages), size=batch)]
        x, mask = _side_by_side([vectors(b) for b, _ in chosen])
        labels = np.zeros(x.shape[:2], np.float32)
        for i, (_, y) in enumerate(chosen):
            labels[: len(y), i] = y
        adam.step(weights, slopes(weights, x, mask, labels)[1])
    return weights


_RUN = "key long, blocks array<struct<text: string, names: array<string>, tag: string, linked: double>>"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A run of blocks of each page: its beginning, its end, or one between, as its key decides."""
    for batch in batches:
        keys, runs = batch.column("key"), []
        for key, page in zip(keys.to_pylist(), batch.column("html")):
            blocks = leaf_blocks(page.as_py())
            beyond = max(0, len(blocks) - TRAINING_BLOCKS)
            first = (0, beyond, key // 3 % (beyond + 1))[key % 3]
            runs.append([{**b._asdict(), "text": b.text[:TRAINING_CHARS].rstrip()} for b in blocks[first : first + TRAINING_BLOCKS]])
        block = pa.struct([("text", pa.string()), ("names", pa.list_(pa.string())), ("tag", pa.string()), ("linked", pa.float64())])
        yield pa.RecordBatch.from_arrays([keys, pa.array(runs, pa.list_(block))], ["key", "blocks"])


def main_texts(pages: list[str], weights: Weights) -> list[str]:
    """The main text of each page: its blocks that the labeller takes for main text, one a line."""
    cut = [leaf_blocks(p) for p in pages]
    every = [b for page in cut for b in page]
    rows, ends = vectors(every), np.cumsum(list(map(len, cut)), dtype=np.int64)
    texts, order, first = [""] * len(pages), [i for i in np.argsort(list(map(len, cut)), kind="stable") if cut[i]], 0
    while first < len(order):
        last = first + 1
        while last < len(order) and (last + 1 - first) * len(cut[order[last]]) <= STEP_BLOCKS:
            last += 1
        group = order[first:last]
        x, mask = _side_by_side([rows[ends[i] - len(cut[i]) : ends[i]] for i in group])
        chosen = predict(weights, x, mask) >= 0.5
        for k, i in enumerate(group):
            texts[i] = "\n".join(b.text for b, keep in zip(cut[i], chosen[:, k]) if keep)
        first = last
    return texts


def extract_main_text(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Extract the main text of every page from its whole html.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Null or empty html, and pages without main text, give an empty
    text. Repeated rows are repeated; an empty table gives an empty result.

    The labeller is trained on about ``training_pages`` pages of any length,
    chosen by a hash of their html, and on up to 200 blocks in a row of each. Returns ``page_id``, ``url``,
    ``text`` and ``n_chars``, its length in code points.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    share = min(1.0, training_pages / max(1, rows.select("page_id").count()))
    filled = rows.where("html != ''").select(F.xxhash64("html").alias("key"), "html")
    sample = filled.where(F.pmod("key", F.lit(1_000_000)) < int(1_000_000 * share) + 1).mapInArrow(_runs, _RUN)
    chosen = sample.dropDuplicates(["key"]).limit(2 * training_pages).collect()
    weights = train_labeller([[Block(b.text, tuple(b.names), b.tag, b.linked) for b in r.blocks] for r in sorted(chosen, key=lambda r: r.key) if r.blocks])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, _ in text_blocks(batch.column("html")):
                part = batch.slice(row, len(offsets) - 1)
                texts = main_texts(part.column("html").to_pylist(), weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    return rows.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
