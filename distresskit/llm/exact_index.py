"""Exact duplicates through an extendible-hash index on shared files.

Texts are filed by a 64-bit hash. The first bits of the hash choose an entry of
the directory, and the entry names a bucket. A bucket that would grow too large
is split in two by one more bit; the directory doubles when a bucket needs more
bits than it has. One task owns each bucket. It keeps the texts of one hash in a
chain and compares their bytes, so texts that merely share a hash stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.frames import join_small
from distresskit.session import materialize

MOST_BITS = 16
BUCKET_BYTES = 2 << 20


def grow_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Split overfull buckets until all fit or no bits are left; returns the bucket of each directory entry.

    ``sizes`` are the bytes filed under each value of the first bits; their
    number is a power of two.
    """
    most = len(sizes).bit_length() - 1
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.float64)))
    depth, directory, buckets = 0, np.zeros(1, np.int32), 1
    waiting = [(0, 0, 0)]  # bucket, its own number of bits, their value
    while waiting:
        bucket, bits, value = waiting.pop()
        first, width = value << (most - bits), 1 << (most - bits)
        if bits == most or total[first + width] - total[first] <= capacity:
            continue
        if bits == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        step = 1 << (depth - bits - 1)
        directory[(2 * value + 1) * step : (2 * value + 2) * step] = buckets
        waiting += [(bucket, bits + 1, 2 * value), (buckets, bits + 1, 2 * value + 1)]
        buckets += 1
    return directory


def _entries(directory: np.ndarray):
    """Entries to file: equal texts that arrive together become one, so a large group of copies shrinks before it moves."""
    shift = np.uint64(64 - (len(directory).bit_length() - 1))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table(batch).group_by(["key", "text"]).aggregate([("doc_id", "max"), ([], "count_all")]).combine_chunks()
            key = found["key"].to_numpy().view(np.uint64)
            bucket = directory[(key >> shift).astype(np.int64)] if len(directory) > 1 else np.zeros(len(key), np.int32)
            columns = [pa.array(bucket), *(found[c] for c in ("key", "text", "doc_id_max", "count_all"))]
            yield from pa.table(columns, ["bucket", "key", "text", "last_id", "copies"]).to_batches()

    return entries


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index records of the buckets that this task owns; entries arrive in order of their hash."""
    now, chain = None, {}

    def records(key: int, texts: dict[str, list]) -> list[tuple]:
        return [(key, hashlib.sha256(text.encode()).hexdigest(), last, copies) for text, (last, copies) in texts.items()]

    def block(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))], ["key", "text_sha256", "keep_id", "group_size"])

    for batch in batches:
        done = []
        for key, text, last, copies in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "last_id", "copies"))):
            if key != now:
                done += records(now, chain)
                now, chain = key, {}
            slot = chain.setdefault(text, [None, 0])
            slot[0] = last if slot[0] is None else slot[0] if last is None else max(last, slot[0])
            slot[1] += copies
        yield block(done)
    yield block(records(now, chain))


def build_index(texts: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all texts: ``key``, ``text_sha256``, ``keep_id`` and ``group_size`` of each distinct text."""
    filed = texts.withColumn("key", F.xxhash64("text"))
    sizes = np.zeros(1 << MOST_BITS)
    prefix = F.shiftrightunsigned("key", 64 - MOST_BITS).alias("prefix")
    for prefix_value, size in filed.groupBy(prefix).agg(F.sum(F.octet_length("text") + F.lit(16)).alias("size")).toPandas().itertuples(index=False):  # 65,536 rows at most
        sizes[prefix_value] = size
    entries = filed.mapInArrow(_entries(grow_directory(sizes, bucket_bytes)), "bucket int, key long, text string, last_id long, copies long")
    owned = entries.repartition("bucket").sortWithinPartitions("key")
    return materialize(owned.mapInArrow(_own, "key long, text_sha256 string, keep_id long, group_size long"), "exact-index")


def find_exact_copies(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Say for every document which of its exact copies stays.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Texts are equal if all their bytes are; a null text counts as
    empty. Of equal texts the one with the largest ``doc_id`` stays. Rows that
    repeat this ``doc_id`` are the same document and all count as kept; a row
    without ``doc_id`` is kept only if no copy has one.

    Returns every row: ``doc_id``, ``keep_id``, ``group_size`` (rows with this
    text), ``kept`` and ``text_sha256``. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    index = build_index(texts, bucket_bytes)
    rows = texts.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return join_small(rows, index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
