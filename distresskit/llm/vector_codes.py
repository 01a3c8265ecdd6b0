"""Product quantisation of vectors with exact integer arithmetic.

Vectors are cut into parts, and each part position has its own codebook, fitted
by k-means. The parts are sorted along a Hilbert curve, so near ones stand
together, and stored as flat blocks. A block knows the smallest box around its
parts, and their number and sum. In each round the box is measured against the
codebook: an entry whose least distance to the box exceeds another entry's
greatest distance is nearest to none of the block's parts. Only the entries
left are compared with each part; if one is left, the block's sum counts whole.

Blocks are read again in each round and add up to one small table of sums, so a
lost executor costs only its own blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distresskit.session import materialize

BLOCK_PARTS = 256
CURVE_BITS = 62
#: Beyond this, squared distances could leave 64 bits.
LARGEST = 1 << 28

_FLAT = "row long, vec_id long, label int, part int, place long, components binary"
_BLOCKS = "part int, n int, low array<long>, high array<long>, total array<long>, rows array<long>, vec_ids array<long>, labels array<int>, components binary"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of points with ``bits``-bit coordinates on a Hilbert curve (Skilling, 2004)."""
    x = points.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for before, axis in zip(x[:-1], x[1:]):
        axis ^= before
    flip = np.zeros(len(points), np.int64)
    for level in reversed(range(1, bits)):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    places = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in x:
            places = places << 1 | axis >> level & 1
    return places


def shortlist(entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indexes of the codebook entries that can be nearest to a point in the box, ascending."""
    nearest = np.maximum(np.maximum(low - entries, entries - high), 0)
    farthest = np.maximum(abs(entries - low), abs(entries - high))
    return np.flatnonzero((nearest * nearest).sum(1) <= (farthest * farthest).sum(1).min())


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of several, and its squared distance."""
    largest = int(max(abs(points).max(), abs(entries).max()))
    if 4 * points.shape[1] * largest * largest < 1 << 53:  # whole numbers of this size are exact as doubles
        x, c = points.astype(np.float64), entries.astype(np.float64)
        distances = (c * c).sum(1) - 2 * (x @ c.T)
        found = distances.argmin(1)
        return found, (distances[np.arange(len(x)), found] + (x * x).sum(1)).astype(np.int64)
    distances = np.stack([((points - c) ** 2).sum(1) for c in entries], axis=1)
    found = distances.argmin(1)
    return found, distances[np.arange(len(points)), found]


def _flat_parts(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """One row for each part of each vector, with its place on the curve."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            lists = batch.column("vector")
            lengths = lists.value_lengths().to_numpy()
            if (lengths != lengths[0]).any() or lengths[0] % parts:
                raise ValueError(f"vectors need one length that {parts} divides")
            x = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1) * scale)
            if x.size and abs(x).max() > LARGEST:
                raise ValueError(f"components times {scale} must lie within {LARGEST}")
            x = x.astype(np.int64)
            width = x.shape[1] // parts
            bits = max(1, CURVE_BITS // max(1, width))
            for part in range(parts):
                own = np.ascontiguousarray(x[:, part * width : (part + 1) * width])
                # A logarithmic grid suits any range of values: sign and size of each component.
                size = np.sign(own) * np.log2(1 + abs(own))
                grid = ((size + 29) * ((1 << bits) / 58)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"), batch.column("vec_id"), batch.column("label"), pa.array(np.full(n, part, np.int32)),
                        pa.array(hilbert_places(grid, bits)), pa.array([p.tobytes() for p in own.astype("<i4")], pa.binary()),
                    ],
                    ["row", "vec_id", "label", "part", "place", "components"],
                )

    return vectors.mapInArrow(cut, _FLAT)


def _blocks(flat: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK_PARTS`` parts that are neighbours on the curve."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                for first in range(a, b, BLOCK_PARTS):
                    own = batch.slice(first, min(b - first, BLOCK_PARTS))
                    components = b"".join(own.column("components").to_pylist())
                    x = np.frombuffer(components, "<i4").reshape(own.num_rows, -1).astype(np.int64)
                    found.append((part[first], own.num_rows, x.min(0), x.max(0), x.sum(0), *(own.column(c).to_pylist() for c in ("row", "vec_id", "label")), components))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = [c.split()[0] for c in _BLOCKS.split(", ")]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), longs, longs, longs, longs, longs, pa.list_(pa.int32()), pa.binary()]
    # Equal parts share a place; the row number spreads them over tasks.
    order = ["part", "place", "row"]
    return flat.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCKS)


def _block_rows(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block with the entries that can be nearest to its parts."""
    for batch in batches:
        for block in batch.to_pylist():
            entries = codebooks[block["part"]]
            yield block, shortlist(entries, np.array(block["low"]), np.array(block["high"]))


def _points(block: dict) -> np.ndarray:
    return np.frombuffer(block["components"], "<i4").reshape(block["n"], -1).astype(np.int64)


def _refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move each codebook entry to the floor of the mean of the parts nearest to it."""
    parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, n_entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for block, able in _block_rows(batches, codebooks):
            part = block["part"]
            if len(able) == 1:
                counts[part, able[0]] += block["n"]
                totals[part, able[0]] += block["total"]
                continue
            points = _points(block)
            found = able[nearest_entries(points, codebooks[part][able])[0]]
            counts[part] += np.bincount(found, minlength=n_entries)
            np.add.at(totals[part], found, points)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), *(pa.array(c) for c in totals[part, entry].T)],
            ["part", "entry", "n", *sums],
        )

    sums = [f"s{i}" for i in range(width)]
    moved = codebooks.copy()
    added = blocks.select("part", "n", "low", "high", "total", "components").mapInArrow(add_up, ", ".join(["part int", "entry int", "n long", *(f"{s} long" for s in sums)]))
    for r in added.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("n", *sums))).collect():  # one row an entry at most
        moved[r.part, r.entry] = np.array(r[3:]) // r.n
    return moved


def compress_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to all vectors and encode each of them.

    Each component becomes the floor of ``scale`` times itself. A part
    position's codebook begins with that part of the ``entries`` vectors that
    have the smallest ids, and moves ``rounds`` times to the floored means of the
    parts nearest to each entry. Ties go to the first entry, and an entry that
    is nearest to nothing stays.

    ``vectors`` needs ``vec_id``, ``label`` and the column named by ``vector``;
    other columns are ignored. Rows whose vector is null, or holds a null or a
    number that isn't finite, are left out. Repeated rows each count and get a
    row of their own. The rest must have one length that ``parts`` divides.

    Returns ``vec_id``, ``label``, ``codes`` (an array of entry numbers in order
    of the parts) and ``error`` (the squared distance to the entries), and the
    codebooks as (part, entry, component). Without vectors both are empty.
    """
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(v.isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("int"), v.alias("vector")
    )
    first = [r.vector for r in kept.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    start = np.floor(np.array(first, np.float64) * scale).astype(np.int64)
    codebooks = start.reshape(len(first), parts, len(first[0]) // parts if first else 0).transpose(1, 0, 2).copy()
    blocks = materialize(_blocks(_flat_parts(kept, parts, scale)), "vector-blocks")
    for _ in range(rounds if first else 0):
        codebooks = _refine(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, able in _block_rows(batches, codebooks):
            found, error = nearest_entries(_points(block), codebooks[block["part"]][able])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["rows"], pa.int64()), pa.array(block["vec_ids"], pa.int64()), pa.array(block["labels"], pa.int32()), pa.array(np.full(len(found), block["part"], np.int32)), pa.array(able[found], pa.int32()), pa.array(error)],
                ["row", "vec_id", "label", "part", "code", "error"],
            )

    coded = blocks.mapInArrow(encode, "row long, vec_id long, label int, part int, code int, error long")
    codes = [F.max(F.when(F.col("part") == p, F.col("code"))) for p in range(parts)]
    whole = coded.groupBy("row", "vec_id", "label").agg(F.array(*codes).alias("codes"), F.sum("error").alias("error"))
    return whole.drop("row"), codebooks


def code_text(codes: Column) -> Column:
    """Two lower-case hexadecimal digits for each code."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
