"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

Two sets A and B with Jaccard similarity of at least 0.8 differ in at most
(|A| + |B|) / 9 shingles. The join rests on two kinds of sketch, both made by
XOR, in which a shingle that both sets share leaves no trace:

* A bit sketch flips one bit for each shingle. The Hamming distance of two
  sketches is never more than the number of shingles that differ.
* Block hashes: shingles are dealt by hash into more blocks than can differ,
  and those of a block are XORed into one hash. By the pigeonhole principle
  two similar sets agree in most blocks, so they agree in one of the first
  ``d + 1`` blocks in any order common to all sets (``d``: the most that may
  differ). Blocks with most shingles come first, as chance agreement is rarest
  there.

The number of blocks depends on the size band of a set, which spans a factor of
four; a set near the upper edge also enters the next band. Sets that agree in a
block are candidates; the Hamming distance discards most false ones, and the
shingle sets themselves decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.arrays import mix, shingle_sets
from distresskit.llm.components import connected_components
from distresskit.llm.frames import join_small
from distresskit.session import materialize

SHINGLE_WORDS = 5
GROUP_ROWS = 1000  # sets of a shared block in one share

_PROFILE = "doc_id long, n_shingles long, set_key binary, sketch binary, blocks array<long>"


def differing(n: int) -> int:
    """The most shingles in which a set of ``n`` can differ from a similar one, of up to 5/4 its size."""
    return (n + 5 * n // 4) // 9


def _bands(n: int) -> list[int]:
    band = (n.bit_length() - 1) // 2
    return [band, band + 1] if 5 * n // 4 >= 4 ** (band + 1) else [band]


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit; four to sixteen bits for each shingle."""
    bits = max(64, 4 ** (_bands(len(shingles))[0] + 2))
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)


def block_hashes(shingles: np.ndarray, band: int) -> np.ndarray:
    """Hashes of the ``d + 1`` fullest blocks of sorted shingles, in one band."""
    blocks, wanted = max(16, 13 * 4**band // 10), differing(len(shingles)) + 1
    at = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, len(at)))
    where = at[first]
    hashes = np.bitwise_xor.reduceat(shingles, first)
    if len(first) < wanted:  # empty blocks come last in the order, but they count
        empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), where)[: wanted - len(first)]
        where, hashes = np.append(where, empty), np.append(hashes, np.zeros(len(empty), np.uint64))
        count = np.append(count, np.zeros(len(empty), np.int64))
    hashes = mix(hashes + (where * np.uint64(64) + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15))
    if len(hashes) > wanted:
        order = ((np.uint64(255) - np.minimum(count, 255).astype(np.uint64)) << np.uint64(56)) | (hashes >> np.uint64(8))
        hashes = hashes[np.argpartition(order, wanted - 1)[:wanted]]
    return hashes


def hamming(a: bytes, b: bytes) -> int:
    """Distance of two bit sketches; the longer one is folded to the length of the other."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    size = min(len(x), len(y))
    folded = [np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches, blocks = [], [], [], []
        for _, s in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            n = len(s)
            sizes.append(n)
            keys.append(np.array([np.bitwise_xor.reduce(s), mix(s).sum(dtype=np.uint64)]).tobytes() + n.to_bytes(4, "little") if n else None)
            similar = differing(n) > 0  # smaller sets are similar only to equal ones
            sketches.append(bit_sketch(s).tobytes() if similar else None)
            blocks.append(np.concatenate([block_hashes(s, band) for band in _bands(n)]).view(np.int64) if similar else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "sketch", "blocks"],
        )


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sketches don't rule out similarity."""
    for batch in batches:
        x = batch.to_pydict()
        keep = [hamming(s, t) <= (m + n) // 9 for s, t, m, n in zip(x["sketch_a"], x["sketch_b"], x["n_a"], x["n_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for _, s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for s, t in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(s.as_buffer(), np.uint64), np.frombuffer(t.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= 80 * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one group, of different components, that sizes and sketches allow. Rows come sorted by group."""
    rest: dict[str, list] = {}
    for batch in batches:
        new = batch.to_pydict()
        rows = {k: rest.get(k, []) + new[k] for k in new}
        keys = list(zip(rows["block"], rows["low"], rows["high"]))
        cut = next((i for i in range(len(keys) - 1, 0, -1) if keys[i] != keys[i - 1]), 0)
        yield from _group_pairs(keys[:cut], rows)
        rest = {k: v[cut:] for k, v in rows.items()}
    if rest:
        yield from _group_pairs(list(zip(rest["block"], rest["low"], rest["high"])), rest)


def _group_pairs(keys: list, rows: dict[str, list]) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(keys):
        end = start + 1
        while end < len(keys) and keys[end] == keys[start]:
            end += 1
        _, low, high = keys[start]
        part = {k: v[start:end] for k, v in rows.items()}
        sketches = [np.frombuffer(s, np.uint64) for s in part["sketch"]]
        size = min(map(len, sketches))
        bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, size), axis=0) for s in sketches])
        ids, n, component, share = (np.array(part[k]) for k in ("doc_id", "n_shingles", "component", "share"))
        found = []
        for i in np.flatnonzero(share == low):
            j = np.flatnonzero((share == high) & (component != component[i]) & (5 * np.minimum(n, n[i]) >= 4 * np.maximum(n, n[i])))
            if low == high:
                j = j[j > i]
            near = np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64) <= (n[j] + n[i]) // 9
            found += [(min(ids[i], x), max(ids[i], x)) for x in ids[j[near]]]
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        start = end


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate pairs (``a``, ``b``) whose shingle sets are similar."""
    pairs = materialize(pairs, "similar-sets")
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similar-sets")
    sets = materialize(
        join_small(texts, ids, "doc_id").mapInArrow(_sets, "doc_id long, shingles binary").distinct(),
        "similar-sets",
    )
    sides = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return materialize(sides.mapInArrow(_similar, "a long, b long"), "similar-sets")


def _near_hubs(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of ``hub`` and ``doc_id`` that sizes and sketches allow."""
    pairs = rows.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
    return pairs.where("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)").mapInArrow(_close, "a long, b long")


def _unsettled(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of the blocks whose sets are still in several components.

    Of blocks with the same sets, one is enough. Adds the largest component of
    the block (``main``), one set of it (``hub``), and the number of sets
    inside (``inner``) and outside it (``outer``).
    """
    rows = shared.select("doc_id", "block").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "doc_id"))
    hashed = F.xxhash64("doc_id")
    parts = rows.groupBy("block", "component").agg(
        F.count("*").alias("n"),
        F.max_by("doc_id", F.xxhash64("doc_id", "block")).alias("hub"),
        F.sum(hashed.cast("decimal(20,0)")).alias("total"),
        F.bit_xor(hashed).alias("parity"),
    )
    blocks = parts.groupBy("block").agg(
        F.max(F.struct("n", "component", "hub")).alias("largest"),
        F.sum("n").alias("sets"),
        F.sum("total").alias("total"),
        F.bit_xor("parity").alias("parity"),
    ).where("largest.n < sets")
    blocks = blocks.groupBy("sets", "total", "parity").agg(F.min(F.struct("block", "largest")).alias("first"))
    blocks = blocks.select("first.block", F.col("first.largest.component").alias("main"), "first.largest.hub", F.col("first.largest.n").alias("inner"), F.expr("sets - first.largest.n").alias("outer"))
    return materialize(rows.join(blocks, "block"), "similar-sets")


def _cells(unsettled: DataFrame) -> DataFrame:
    """Deal the sets of each block into shares, and pairs of shares into cells that are compared at once.

    Sets of the largest component need comparing only with those outside it, so
    each is copied once for every share of the others, which are mostly few.
    """
    inner, outer = (F.ceil(F.col(n) / GROUP_ROWS).cast("int") for n in ("inner", "outer"))
    is_main = F.col("component") == F.col("main")
    dealt = F.xxhash64("doc_id")
    share = F.when(is_main, F.pmod(dealt, inner)).otherwise(inner + F.pmod(dealt, outer)).cast("int")
    others = F.sequence(F.when(is_main, inner).otherwise(F.lit(0)), inner + outer - 1)
    return unsettled.select("block", "doc_id", "component", share.alias("share"), F.explode(others).alias("other")).select(
        "block", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high"), "share", "doc_id", "component"
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are what stands between white space, with A-Z in lower case.
    A document's set holds its distinct five-word shingles, or all its words as
    one if there are fewer; two documents are linked if their sets have a
    Jaccard similarity of at least 0.8. No link between different sets is lost.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group. Null and empty texts have no shingles and stay
    alone. Equal sets, such as repeated rows, are handled as one. A row without
    ``doc_id`` joins a group only through an equal set. An empty table gives
    an empty result.

    First, the sets that share a block are all compared with the smallest of
    them, which settles groups of copies in linear time. Next, where a block
    still spans several groups, sets outside its largest group are compared with
    one member of that, another one in each block. Only pairs that share a block
    and are still in different groups are then left to compare.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = materialize(texts.mapInArrow(_profile, _PROFILE), "similar-sets")
    copies = materialize(
        profiles.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "similar-sets",
    )
    distinct = join_small(profiles.where("blocks is not null and doc_id is not null"), copies, "set_key", "left").where("first_id is null or first_id = doc_id")
    filed = distinct.select("doc_id", F.explode("blocks").alias("block"))
    hubs = filed.groupBy("block").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    shared = materialize(filed.join(hubs, "block"), "similar-sets")
    sketches = profiles.where("sketch is not null").select("doc_id", "n_shingles", "sketch").distinct()
    links = _links(_near_hubs(shared.where("hub < doc_id"), sketches), texts)
    unsettled = _unsettled(shared, connected_components(links))
    links = links.union(_links(_near_hubs(unsettled.where("component != main"), sketches), texts))
    unsettled = _unsettled(unsettled, connected_components(links))
    cell = ["block", "low", "high"]
    more = _cells(unsettled).join(sketches, "doc_id").repartition(*cell).sortWithinPartitions(*cell).mapInArrow(_across, "a long, b long").distinct()
    components = connected_components(links.union(_links(more, texts)))

    members = join_small(profiles.select("doc_id", "n_shingles", "set_key"), copies, "set_key", "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("node"))
    return members.join(components, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
