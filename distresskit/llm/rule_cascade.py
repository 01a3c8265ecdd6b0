"""Quality rules as a short-circuit cascade.

A rule rejects texts whose measure lies outside its bounds, and a text needs to
be measured only until one rule rejects it. So each task times every rule on its
first block of texts, sees which of them it rejects, and orders the rules by
rejections per second; the texts after that pass through the rules in this
order, and each rule sees only what the rules before it have left. The order
changes how much is computed, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.arrays import byte_run_hashes, mix, run_hashes, text_blocks, words

WINDOW_WORDS = 5


def _bytes_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SEPARATES = _bytes_table(" \t\n\v\f\r")
_SYMBOLS = _bytes_table("#*$%&|<>")
_UPPER = _bytes_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _bytes_table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_LETTERS[0x80:] = True  # every other alphabet


class Texts:
    """Some texts as bytes. What several measures need is computed when first asked for."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self.offsets, self.data = offsets, data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, chosen: np.ndarray) -> Texts:
        """The texts whose mark in ``chosen`` is true."""
        if chosen.all():
            return self
        lengths = np.diff(self.offsets)
        return Texts(np.concatenate(([0], np.cumsum(lengths[chosen]))), self.data[np.repeat(chosen, lengths)])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return words(self.offsets, self.data, fold_case=False)

    def count_bytes(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate(([0], np.cumsum(marked)))
        return np.diff(total[self.offsets])


def n_words(texts: Texts) -> np.ndarray:
    """Runs of characters other than space and U+0009 to U+000D."""
    return np.diff(texts.words[3])


def word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    continues = (texts.data & 0xC0) == 0x80
    return texts.count_bytes(~_SEPARATES[texts.data] & ~continues)


def n_symbols(texts: Texts) -> np.ndarray:
    """Characters ``# * $ % & | < >``."""
    return texts.count_bytes(_SYMBOLS[texts.data])


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    # A line begins with its text or after a line break, so texts without any byte have a line too.
    first = np.concatenate((texts.offsets[:-1], breaks + 1))
    last = np.concatenate((texts.offsets[1:], breaks))
    text = np.concatenate((np.arange(len(texts)), np.searchsorted(texts.offsets, breaks, "right") - 1))
    order = np.lexsort((first, text))
    first, text = first[order], text[order]
    ends = np.sort(last)  # lines follow one another, so their ends are in the same order
    word_starts = texts.words[1]
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, first)
    first, ends, text = first[filled], ends[filled], text[filled]
    repeated = _repeats(byte_run_hashes(texts.data, first, ends, fold_case=False), text)[1]
    return np.bincount(text[repeated], minlength=len(texts))


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words inside five-word windows that the text holds at least twice, the first one included."""
    hashes, _, _, before = texts.words
    start = np.arange(max(0, len(hashes) - WINDOW_WORDS + 1))
    text = np.searchsorted(before, start, "right") - 1
    inside = start + WINDOW_WORDS <= before[text + 1]
    start, text = start[inside], text[inside]
    found = start[_repeats(run_hashes(hashes, start, start + WINDOW_WORDS), text)[0]]
    change = np.zeros(len(hashes) + 1, np.int64)
    change[found] += 1
    change[found + WINDOW_WORDS] -= 1
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return np.diff(covered[before])


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes their text holds more than once, and which repeat an earlier one."""
    key = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key) + 1, bool)
    again[1:-1] = key[order[1:]] == key[order[:-1]]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    twice[order], later[order] = again[:-1] | again[1:], again[:-1]
    return twice, later


def _per(amount: np.ndarray, of: np.ndarray) -> np.ndarray:
    return amount / np.maximum(of, 1)


def mean_word_length(texts: Texts) -> np.ndarray:
    return _per(word_chars(texts), n_words(texts))


def symbols_per_word(texts: Texts) -> np.ndarray:
    return _per(n_symbols(texts), n_words(texts))


def repeat_share(texts: Texts) -> np.ndarray:
    return _per(n_repeat_words(texts), n_words(texts))


def dup_line_share(texts: Texts) -> np.ndarray:
    return _per(n_dup_lines(texts), texts.count_bytes(texts.data == 0x0A) + 1)


def upper_share(texts: Texts) -> np.ndarray:
    """Share of letters in A-Z."""
    return _per(texts.count_bytes(_UPPER[texts.data]), texts.count_bytes(_LETTERS[texts.data]))


def lettered_share(texts: Texts) -> np.ndarray:
    """Share of words that hold a letter."""
    _, first, last, before = texts.words
    letters = np.concatenate(([0], np.cumsum(_LETTERS[texts.data])))
    lettered = np.concatenate(([0], np.cumsum(letters[last] > letters[first])))
    return _per(np.diff(lettered[before]), np.diff(before))


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: Callable[[Texts], np.ndarray]
    least: float = -np.inf
    most: float = np.inf

    def passes(self, texts: Texts) -> np.ndarray:
        value = self.measure(texts)
        return (value >= self.least) & (value <= self.most)


#: Bounds in common use for prose in alphabetic languages.
PROSE_RULES = (
    Rule("few words", n_words, least=10),
    Rule("repeated words", repeat_share, most=0.2),
    Rule("word length", mean_word_length, least=2, most=15),
    Rule("symbols", symbols_per_word, most=0.1),
    Rule("repeated lines", dup_line_share, most=0.3),
    Rule("capitals", upper_share, most=0.5),
    Rule("words without letters", lettered_share, least=0.8),
)


def order_rules(passed: np.ndarray, seconds: Sequence[float]) -> list[int]:
    """Order rules by rejections per second.

    ``passed[r, t]`` tells whether rule ``r`` passes text ``t`` of a sample.
    Each next rule is the one that rejects most per second of what the rules
    before it leave; rules that reject nothing more come last, cheap ones first.
    """
    left, order, alive = list(range(len(seconds))), [], np.ones(passed.shape[1], bool)
    while left:
        best = max(left, key=lambda r: ((alive & ~passed[r]).sum() / max(seconds[r], 1e-9), -seconds[r]))
        order.append(best)
        left.remove(best)
        alive &= passed[best]
    return order


def apply_rules(documents: DataFrame, rules: Sequence[Rule] = PROSE_RULES, measures: Sequence[Callable[[Texts], np.ndarray]] = ()) -> DataFrame:
    """Return ``doc_id``, each of ``measures`` as a long column, and ``kept``.

    ``kept`` is true where no rule rejects the text. ``measures``, counts named
    like their functions, are computed for every text, rejected or not.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    null text counts as empty: all its measures are 0. Every row has its own
    result, repeated ones too, and an empty table gives an empty result. No
    text is cut, however long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column("text")):
                texts = Texts(offsets, data)
                counts = [pa.array(measure(texts), pa.int64()) for measure in measures]
                if order is None:
                    passed, seconds = [], []
                    for rule in rules:
                        began = time.perf_counter()
                        passed.append(rule.passes(Texts(offsets, data)))
                        seconds.append(time.perf_counter() - began)
                    passed = np.array(passed, bool).reshape(len(rules), len(texts))
                    order, kept = order_rules(passed, seconds), passed.all(axis=0)
                else:
                    kept, left = np.zeros(len(texts), bool), np.arange(len(texts))
                    for r in order:
                        passing = rules[r].passes(texts)
                        left, texts = left[passing], texts.take(passing)
                    kept[left] = True
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(kept)), *counts, pa.array(kept)], names)

    names = ["doc_id", *(m.__name__ for m in measures), "kept"]
    schema = ", ".join(["doc_id long", *(f"{m.__name__} long" for m in measures), "kept boolean"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
