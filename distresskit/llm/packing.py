"""Packing documents into fixed-length training sequences with little padding.

A document longer than a sequence is cut into full sequences and a rest. The
rests are packed by minimum bin slack: for each sequence, a subset-sum search
over the lengths still left finds those that fill it most closely. The search
sees only how many rests of each length there are, at most one count a length,
so it takes the same time for any number of documents; a filling that is found
is used as often as the counts allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distresskit.llm.frames import join_small
from distresskit.llm.tokens import encoded_blocks, releasing_encoder
from distresskit.session import materialize

BLOCK_BYTES = 5 << 19  # of text encoded at once


class Filling(NamedTuple):
    """Lengths that share a sequence, with their numbers, and how many sequences are filled this way."""

    sequences: int
    copies: dict[int, int]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the given lengths whose sum comes closest to ``room``, not above it.

    ``counts`` says how many of each length there are. Bit ``s`` of ``reached``
    is set if the sum ``s`` can be made of the lengths tried so far; the states
    in between lead back to the lengths used.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            copies = min(copies, left)
            steps.append((reached, length, copies))
            reached |= reached << length * copies & mask
            left, copies = left - copies, copies * 2
    total, used = reached.bit_length() - 1, {}
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + copies
            total -= length * copies
    return used


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that use up all lengths, each begun with the longest one left."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        copies = fullest({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        copies[longest] = copies.get(longest, 0) + 1
        times = min(left[k] // n for k, n in copies.items())
        plan.append(Filling(times, copies))
        left = {k: n for k in left if (n := left[k] - times * copies.get(k, 0))}
    return plan


def _slots(plan: list[Filling]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their rank within the length."""
    rows, used, sequence = [], {}, 0
    for times, copies in plan:
        offset = 0
        for length, n in copies.items():
            rows.append((length << 44 | used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return dict(zip(("key", "sequence", "copies", "offset"), np.array(sorted(rows), np.int64).reshape(-1, 4).T))


_PIECES = "doc_id long, start long, length long, doc_tokens long, part int, rank_in_part long, tokens binary"


def _as_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of ids as byte strings, four little-endian bytes an id."""
    offsets, data = pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<i4", copy=False))
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def _cut(tokenizer: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, ids, bounds in encoded_blocks(batch.column("text"), tokenizer, end_id, BLOCK_BYTES):
                total = np.diff(bounds)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, total[doc] - start)
                order = np.argsort(length, kind="stable")
                ordered, rank = length[order], np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + used[ordered]
                used += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(total)).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(total[doc]),
                        pa.array(np.full(len(doc), part, np.int32)), pa.array(rank),
                        _as_bytes(ids, np.append(bounds[doc] + start, len(ids))),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "part", "rank_in_part", "tokens"],
                )

    return cut


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``capacity``.

    ``documents`` needs ``doc_id`` (long) and ``text``; a null text counts as
    empty. Every document ends with ``end_id``, so an empty one is a piece of
    one token. Repeated rows are packed as often as they occur. An empty table
    gives an empty result.

    Returns a row per piece: ``doc_id``, ``start`` (in its document),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` (where it stands)
    and its ``tokens``, as little-endian 32-bit integers. The pieces of a sequence follow each other without gaps.
    """
    pieces = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing_encoder(_cut(tokenizer, end_id, capacity), tokenizer), _PIECES), "packing")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = materialize(
        pieces.groupBy("length", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "packing"
    )
    # A row for each part, so that it stays small enough to be broadcast: otherwise all tokens would be shuffled.
    before = materialize(ranks.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")), "packing")
    counts = {r["length"]: r["n"] for r in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row a length
    slots = _slots(plan_fillings(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(slots["key"], length << 44 | rank, "right") - 1
            beyond = rank - (slots["key"][at] & (1 << 44) - 1)
            sequence, nth = slots["sequence"][at] + beyond // slots["copies"][at], beyond % slots["copies"][at]
            kept = ["doc_id", "start", "length", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(slots["offset"][at] + nth * length), batch.column("tokens")],
                [*kept, "sequence_id", "offset", "tokens"],
            )

    ranked = join_small(pieces, before, "part").select(
        "doc_id", "start", "length", "doc_tokens", (F.col("before")[F.col("length")] + F.col("rank_in_part")).alias("rank"), "tokens"
    )
    return ranked.mapInArrow(place, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
