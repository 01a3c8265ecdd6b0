"""Removing passages that several documents share, by hashes of all their 25-word runs.

Most runs stand in one document only, and comparing them all would move more
data than the texts hold. So each run has a mark: the least hash of the shorter
runs inside it. Neighbouring runs mostly have the same mark, and equal runs
always do, so only runs whose mark is in several documents need comparing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.arrays import run_hashes, text_blocks, words
from distresskit.session import materialize

LEAST_WORDS = 25  # of a repeated passage; shorter ones stay
MARK_WORDS = 12


def _word_runs(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: the first byte of its words and, at last, its end; the hash of the run from each word on; its mark."""
    hashes, first, _, before = words(offsets, data)
    places = np.arange(max(0, len(hashes) - LEAST_WORDS + 1))
    runs = run_hashes(hashes, places, places + LEAST_WORDS)
    places = np.arange(max(0, len(hashes) - MARK_WORDS + 1))
    marks, width, inside = run_hashes(hashes, places, places + MARK_WORDS), 1, LEAST_WORDS - MARK_WORDS + 1
    while width < inside:  # the least of ``width`` hashes from each place on
        step = min(width, inside - width)
        marks = np.minimum(marks[:-step], marks[step:])
        width += step
    for a, b, end in zip(before[:-1].tolist(), before[1:].tolist(), offsets[1:]):
        last = max(a, b - LEAST_WORDS + 1)
        yield np.append(first[a:b], end), runs[a:last], marks[a:last]


def _hash_lists(name: str, pick: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]):
    """For ``mapInArrow``: the distinct hashes that ``pick`` takes from each text's runs, marks and ``known`` hashes."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("known") if "known" in batch.schema.names else None
            for row, offsets, data in text_blocks(batch.column("text")):
                found = [np.unique(pick(runs, marks, None if known is None else _hashes(known[row + i]))).view(np.int64) for i, (_, runs, marks) in enumerate(_word_runs(offsets, data))]
                column = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(found)), column], ["doc_id", name])

    return lists


def _hashes(known: pa.ListScalar) -> np.ndarray:
    return np.empty(0, np.uint64) if known.values is None else known.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        earlier = batch.column("earlier")
        for row, offsets, data in text_blocks(batch.column("text")):
            texts, removed = [], []
            for i, (at, runs, _) in enumerate(_word_runs(offsets, data)):
                # Within the text, the first one stays; runs that overlap it are no copies of it.
                _, first, which = np.unique(runs, return_index=True, return_inverse=True)
                repeated = np.arange(len(runs)) - first[which] >= LEAST_WORDS
                repeated |= np.isin(runs, _hashes(earlier[row + i]))
                start = offsets[i]
                text = data[start : offsets[i + 1]]
                spans = _stretches(repeated) if repeated.any() else []
                # Spans count code points: every byte but the continuation bytes 0x80 to 0xBF.
                points = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80))) if spans else None
                removed.append([{"start": int(points[at[a] - start]), "end": int(points[at[b] - start])} for a, b in spans])
                kept, done = [], 0
                for a, b in spans:
                    kept.append(text[done : at[a] - start])
                    done = at[b] - start
                texts.append(b"".join([*map(bytes, kept), bytes(text[done:])]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), pa.array(texts, pa.string()), pa.array(removed, _SPANS)], ["doc_id", "text", "removed"]
            )


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _stretches(repeated: np.ndarray) -> list[tuple[int, int]]:
    """Words covered by repeated runs, as ranges."""
    change = np.zeros(len(repeated) + LEAST_WORDS, np.int64)
    change[: len(repeated)] += repeated
    change[LEAST_WORDS:] -= repeated
    covered = np.concatenate(([False], np.cumsum(change) > 0))
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist()


def _in_several(hashes: DataFrame, name: str) -> DataFrame:
    """Hashes that several documents have, with the smallest ``doc_id``."""
    found = hashes.groupBy(name).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return materialize(found.where("first_id < last_id").drop("last_id"), "repeated-spans")


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """Remove every passage of 25 words or more that an earlier document has already.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Every run of 25 words is hashed, wherever it begins, and the run
    stays only in the document with the smallest ``doc_id`` that has it, at its
    first place there. Words covered by any other run go; so short common lines
    stay. Case and white space make no difference.

    Returns every row: ``doc_id``, the ``text`` that is left, and ``removed``,
    the spans taken out, in code points of the whole text with the end
    exclusive. A null text counts as empty. Rows with one ``doc_id`` count as
    one document and don't remove each other's text; rows without ``doc_id``
    lose only what they repeat themselves. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null")
    marks = materialize(named.mapInArrow(_hash_lists("marks", lambda runs, marks, _: marks), "doc_id long, marks array<long>"), "repeated-spans")
    each_mark = marks.select("doc_id", F.explode("marks").alias("mark"))
    known = each_mark.join(_in_several(each_mark, "mark"), "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("known"))
    compared = named.join(known, "doc_id").mapInArrow(_hash_lists("runs", lambda runs, marks, known: runs[np.isin(marks, known)]), "doc_id long, runs array<long>")
    each = materialize(compared, "repeated-spans").select("doc_id", F.explode("runs").alias("run"))
    earlier = each.join(_in_several(each, "run"), "run").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("run").alias("earlier"))
    return texts.join(earlier, "doc_id", "left").mapInArrow(_clean, "doc_id long, text string, removed array<struct<start: int, end: int>>")
