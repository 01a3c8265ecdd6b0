"""k nearest neighbours among a set of points, exact or approximate.

Both searches cut space with random hyperplanes. A cut goes through the median
of the points it divides, so both halves hold equally many points, however
heavy the tails and however many points are equal (a tiny hash-based shift
tells equal points apart). The first cuts are learned from a bounded sample.

* Exact search: each point first looks within its own block. Its k-th distance
  there bounds how far its neighbours can be, and the distances between blocks
  and a few pivots show which other blocks lie beyond that bound; only the rest
  are searched. Blocks travel in large tiles, each pair of which meets in one
  task, so a point is copied once for each tile and not for each block.
* Approximate search: several independent trees of cuts, each searched only
  within its last cells. The work grows with the number of points times
  ``trees * cell_size``.

Tasks compare bounded blocks with matrix products and give back at most ``k``
neighbours a point, so no step makes all pairs as rows. Ties in distance go to
the smaller horizon, then the smaller id; a point is never its own neighbour,
but an identical twin is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distresskit.session import materialize

NEIGHBOURS = "horizon int, id bigint, nb_horizon int, nb_id bigint, distance double"
SAMPLE_POINTS = 20_000
MOST_CUTS = 12  # cuts in a row that are learned from the sample, so at most 4,096 blocks
TILES, POINTS_IN_TILE = 8, 1 << 16  # so many tiles of blocks, fewer for few cores, and about so many points in one at most
ROWS_AT_ONCE = 512
TWINS_APART = 1e-9
_SPARE = 12  # candidates beyond k whose exact distance is computed


def nearest(points: np.ndarray, refs: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and distances of the ``k`` nearest ``refs`` of each point, ties in order of index.

    ``own`` is the index of each point among the refs, -1 if it is not there.
    Where there are fewer than ``k`` others, distances are filled with infinity.

    A matrix product finds candidates; their distances are then computed
    directly, and rows in which rounding could hide a neighbour are done in full.
    """
    k = min(k, len(refs))
    found, distance = np.empty((len(points), k), np.int64), np.empty((len(points), k))
    squares = (refs * refs).sum(1)
    for first in range(0, len(points), ROWS_AT_ONCE):
        rows = slice(first, first + ROWS_AT_ONCE)
        x = points[rows]
        sizes = (x * x).sum(1)
        rough = sizes[:, None] + squares - 2 * x @ refs.T
        here = np.arange(len(x))
        if own is not None:
            inside = own[rows] >= 0
            rough[here[inside], own[rows][inside]] = np.inf
        m = min(k + _SPARE, len(refs))
        able = np.sort(np.argpartition(rough, m - 1, axis=1)[:, :m], axis=1)

        def exact(able: np.ndarray, x: np.ndarray, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            d = np.sqrt(((x[:, None, :] - refs[able]) ** 2).sum(2))
            d[np.isinf(np.take_along_axis(rough, able, 1))] = np.inf
            order = np.argsort(d, axis=1, kind="stable")[:, :k]
            return np.take_along_axis(able, order, 1), np.take_along_axis(d, order, 1)

        found[rows], distance[rows] = exact(able, x, rough)
        if m < len(refs):
            error = 1e-11 * (sizes + squares.max())
            unsure = np.flatnonzero(np.take_along_axis(rough, able, 1).max(1) <= distance[rows][:, -1] ** 2 + error)
            for i in unsure:
                found[first + i], distance[first + i] = (a[0] for a in exact(np.arange(len(refs))[None], x[i : i + 1], rough[i : i + 1]))
    return found, distance


def _direction(x: np.ndarray, rng: np.random.Generator, tries: int = 8) -> np.ndarray:
    """A direction between two of the points along which the points lie far from their median."""
    some = x[rng.integers(len(x), size=min(len(x), 256))]
    best, far = np.zeros(x.shape[1]), -1.0
    for a, b in rng.integers(len(some), size=(tries, 2)):
        along = some[a] - some[b]
        length = np.linalg.norm(along)
        if length > 0:
            place = some @ (along / length)
            apart = abs(place - np.median(place))
            spread = np.minimum(apart, 3 * np.median(apart)).mean()  # a few far points don't count for more
            if spread > far:
                best, far = along / length, spread
    return best


def _places(x: np.ndarray, noise: np.ndarray, direction: np.ndarray) -> np.ndarray:
    place = (x * direction).sum(1)
    return place + noise * TWINS_APART * (1 + abs(place))


def learn_cuts(x: np.ndarray, noise: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and places of ``2**depth - 1`` cuts; cut ``i`` is followed by ``2i + 1`` and ``2i + 2``."""
    directions, middles = np.zeros(((1 << depth) - 1, x.shape[1])), np.zeros((1 << depth) - 1)
    members = {0: np.arange(len(x))}
    for cut in range(len(middles)):
        own = members.pop(cut)
        if len(own):
            directions[cut] = _direction(x[own], rng)
            place = _places(x[own], noise[own], directions[cut])
            middles[cut] = np.median(place)
            below = place < middles[cut]
            members[2 * cut + 1], members[2 * cut + 2] = own[below], own[~below]
        else:
            members[2 * cut + 1] = members[2 * cut + 2] = own
    return directions, middles


def cells_of(x: np.ndarray, noise: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell that each point falls into, from 0."""
    directions, middles = cuts
    at = np.zeros(len(x), np.int64)
    for _ in range(len(middles).bit_length()):
        at = 2 * at + 1 + (_places(x, noise, directions[at]) >= middles[at])
    return at - len(middles)


def halve(x: np.ndarray, noise: np.ndarray, size: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Cut points into halves until none has more than ``size``; yields their indexes."""
    waiting = [np.arange(len(x))]
    while waiting:
        own = waiting.pop()
        if len(own) <= size:
            yield own
            continue
        order = own[np.argsort(_places(x[own], noise[own], _direction(x[own], rng)), kind="stable")]
        waiting += [order[: len(own) // 2], order[len(own) // 2 :]]


def _matrix(lists: pd.Series) -> np.ndarray:
    return np.vstack(lists.to_numpy()).astype(np.float64)


def _with_noise(points: DataFrame, *also: str) -> DataFrame:
    """Points with a number in [-1, 1) that only their key decides."""
    return points.select("horizon", "id", "features", (F.xxhash64("horizon", "id") / float(1 << 63)).alias("noise"), *also)


def _sampled(points: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and noise of about ``SAMPLE_POINTS`` points at most, chosen by key."""
    share = min(1.0, SAMPLE_POINTS / n)
    some = points.where(F.pmod(F.xxhash64("id", "horizon"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("horizon", "id").toPandas()
    return (_matrix(some["features"]), some["noise"].to_numpy()) if len(some) else (np.zeros((0, 1)), np.zeros(0))


def _count(points: DataFrame, k: int) -> int:
    n = points.count()
    if n <= k:
        raise ValueError(f"need more than {k} points for {k} neighbours, got {n}")
    return n


def _cuts_for(n: int, size: int) -> int:
    """How many cuts in a row leave about ``size`` points."""
    return min(MOST_CUTS, max(0, int(np.ceil(np.log2(n / size)))))


def _rows(keys: pd.DataFrame, refs: pd.DataFrame, found: np.ndarray, distance: np.ndarray) -> pd.DataFrame:
    """A row for each point and neighbour."""
    point, slot = np.nonzero(np.isfinite(distance))
    nb = found[point, slot]
    return pd.DataFrame({
        "horizon": keys["horizon"].to_numpy()[point], "id": keys["id"].to_numpy()[point],
        "nb_horizon": refs["horizon"].to_numpy()[nb], "nb_id": refs["id"].to_numpy()[nb], "distance": distance[point, slot],
    })


def _best(lists: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all neighbours found for each point."""
    order = Window.partitionBy("horizon", "id").orderBy("distance", "nb_horizon", "nb_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("horizon", "id", "rank", "nb_horizon", "nb_id", "distance")


def approx_knn(points: DataFrame, k: int = 5, cell_size: int = 1024, trees: int = 12, seed: int = 42) -> DataFrame:
    """Approximate ``k`` nearest neighbours; the distances given are exact.

    ``points``: horizon, id, features (array of doubles). Every point is
    compared with the at most ``cell_size - 1`` others of its cell in each tree.
    Larger cells or more trees find more of the true neighbours.
    """
    n = _count(points, k)
    cell_size = max(cell_size, 2 * k + 2)  # halves keep more than k points
    points = _with_noise(points)
    x, noise = _sampled(points, n)
    depth = _cuts_for(n, 4 * cell_size)
    forest = [learn_cuts(x, noise, depth, np.random.default_rng([seed, tree])) for tree in range(trees)]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch["features"])
                for tree, cuts in enumerate(forest):
                    yield batch.assign(tree=tree, cell=cells_of(own, batch["noise"].to_numpy(), cuts))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["horizon", "id"], ignore_index=True)
        x, rng = _matrix(cell["features"]), np.random.default_rng([seed, cell["tree"][0], cell["cell"][0]])
        parts = []
        for own in halve(x, cell["noise"].to_numpy(), cell_size, rng):
            own = np.sort(own)
            keys = cell.iloc[own]
            parts.append(_rows(keys, keys, *nearest(x[own], x[own], k, np.arange(len(own)))))
        return pd.concat(parts)

    dealt = points.mapInPandas(deal, "horizon int, id bigint, features array<double>, noise double, tree int, cell int")
    return _best(dealt.groupBy("tree", "cell").applyInPandas(search, NEIGHBOURS).distinct(), k)


def pick_pivots(x: np.ndarray, n: int) -> np.ndarray:
    """Points far from one another: each is the one farthest from those before."""
    chosen, gap = [0], np.full(len(x), np.inf)
    while len(chosen) < min(n, len(x)):
        gap = np.minimum(gap, np.linalg.norm(x - x[chosen[-1]], axis=1))
        chosen.append(int(gap.argmax()))
    return x[chosen]


def within_reach(to_pivots: np.ndarray, bound: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each point (row) can have a neighbour within ``bound`` in each block (column).

    A block's points are between ``low`` and ``high`` away from each pivot. By
    the triangle inequality, a point is at least as far from them as its own
    distance to the pivot lies outside this range.
    """
    least = np.zeros((len(to_pivots), len(low)))
    for own, near, far in zip(to_pivots.T, low.T, high.T):
        np.maximum(least, np.maximum(near - own[:, None], own[:, None] - far), out=least)
    return least <= bound[:, None] * (1 + 1e-9) + 1e-9


def _search_cell(cell: pd.DataFrame, k: int) -> pd.DataFrame:
    """Neighbours that points have in blocks of the other tile, or in other blocks of the same tile.

    Only those at most ``bound`` away count. A matrix product tells which points
    have any in a block, and only these are compared in full.
    """
    cell = cell.sort_values(["horizon", "id"], ignore_index=True)
    x, to_pivots, bound = _matrix(cell["features"]), _matrix(cell["to_pivots"]), cell["bound"].to_numpy()
    blocks, tiles = cell["block"].to_numpy(), cell["tile"].to_numpy()
    members = {b: np.flatnonzero(blocks == b) for b in np.unique(blocks)}
    low, high = ({b: f(to_pivots[own], axis=0)[None] for b, own in members.items()} for f in (np.min, np.max))
    parts = []
    for block, own in members.items():
        own = own[bound[own] >= 0]
        found, distance, limit = np.zeros((len(own), k), np.int64), np.full((len(own), k), np.inf), bound[own].copy()
        for other, refs in members.items():
            if other == block or not len(own) or (tiles[refs[0]] == tiles[own[0]] and cell["low"][0] != cell["high"][0]):
                continue
            able = np.flatnonzero(within_reach(to_pivots[own], limit, low[other], high[other])[:, 0])
            able = able[_any_within(x[own[able]], x[refs], limit[able])]
            if not len(able):
                continue
            nb, far = nearest(x[own[able]], x[refs], k)
            nb, far = np.hstack([found[able], refs[nb]]), np.hstack([distance[able], far])
            order = np.lexsort((nb, far), axis=1)[:, :k]
            found[able], distance[able] = np.take_along_axis(nb, order, 1), np.take_along_axis(far, order, 1)
            limit[able] = np.minimum(limit[able], distance[able, -1])
        distance[distance > bound[own][:, None]] = np.inf
        parts.append(_rows(cell.iloc[own], cell, found, distance))
    return pd.concat(parts)


def _any_within(x: np.ndarray, refs: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether each point has a ref at most ``limit`` away; true as well where rounding leaves it open."""
    sizes, squares = (x * x).sum(1), (refs * refs).sum(1)
    room = limit**2 - sizes + 1e-11 * (sizes + squares.max())
    turned = -2 * refs.T
    found = np.zeros(len(x), bool)
    for first in range(0, len(x), ROWS_AT_ONCE):
        rows = slice(first, first + ROWS_AT_ONCE)
        rough = x[rows] @ turned
        rough += squares
        found[rows] = rough.min(1) <= room[rows]
    return found


def tiles_for(n: int, cores: int) -> int:
    """How many tiles to deal ``n`` points into: no more than give every core a pair, as each point is sent once for each tile."""
    return max(min(TILES, int(np.ceil(np.sqrt(2 * cores)))), -(-n // POINTS_IN_TILE))


def _distinct_knn(points: DataFrame, k: int, block_size: int, n_pivots: int, seed: int) -> DataFrame:
    """The ``k`` nearest others of each point that ``seeks`` them; no two points are equal."""
    n = points.count()
    points = _with_noise(points, "seeks")
    x, noise = _sampled(points, n)
    depth = _cuts_for(n, block_size)
    cuts = learn_cuts(x, noise, depth, np.random.default_rng(seed))
    pivots = pick_pivots(x, n_pivots)
    tiles = min(1 << depth, tiles_for(n, points.sparkSession.sparkContext.defaultParallelism))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(block=cells_of(_matrix(batch["features"]), batch["noise"].to_numpy(), cuts))

    def look_near(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["horizon", "id"], ignore_index=True)
        x, seeks = _matrix(block["features"]), np.flatnonzero(block["seeks"])
        found, distance, bound = np.zeros((len(x), k), np.int64), np.full((len(x), k), np.inf), np.full(len(x), -1.0)
        if len(seeks):
            nb, far = nearest(x[seeks], x, k, seeks)
            found[seeks, : nb.shape[1]], distance[seeks, : nb.shape[1]] = nb, far
            bound[seeks] = distance[seeks, -1]
        return pd.DataFrame({
            "horizon": block["horizon"], "id": block["id"], "features": block["features"], "block": block["block"],
            "to_pivots": list(np.stack([np.linalg.norm(x - p, axis=1) for p in pivots], axis=1)), "bound": bound,
            "nb_horizon": list(block["horizon"].to_numpy()[found]), "nb_id": list(block["id"].to_numpy()[found]), "distance": list(distance),
        })

    looked = materialize(
        points.mapInPandas(deal, "horizon int, id bigint, features array<double>, noise double, seeks boolean, block int").groupBy("block").applyInPandas(
            look_near, "horizon int, id bigint, features array<double>, block int, to_pivots array<double>, bound double, "
            "nb_horizon array<int>, nb_id array<bigint>, distance array<double>"
        ), "neighbours")
    near = looked.select("horizon", "id", F.inline(F.arrays_zip("nb_horizon", "nb_id", "distance"))).where(F.col("distance") < float("inf"))
    if depth == 0:
        return _best(near, k)
    # Each pair of tiles meets in one cell, so a point is sent once for each tile.
    cells = (
        looked.select("horizon", "id", "features", "to_pivots", "bound", "block", F.floor(F.col("block") * tiles / (1 << depth)).cast("int").alias("tile"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")
    )
    far = cells.groupBy("low", "high").applyInPandas(lambda cell: _search_cell(cell, k), NEIGHBOURS)
    return _best(near.unionByName(far), k)


def exact_knn(points: DataFrame, k: int = 5, block_size: int = 2048, n_pivots: int = 16, seed: int = 42) -> DataFrame:
    """Exact ``k`` nearest neighbours of every point among the others.

    ``points``: horizon, id, features (array of doubles). Fails when there are
    ``k`` or fewer points, since some point would lack ``k`` neighbours.

    Equal points are searched for once. Only the first ``k + 1`` of them can be
    anyone's neighbours, and more than ``k`` have all theirs among themselves.
    """
    equal = Window.partitionBy("features").orderBy("horizon", "id")
    points = materialize(points.select(
        "horizon", "id", "features", F.first("horizon").over(equal).alias("of_horizon"), F.first("id").over(equal).alias("of_id"),
        F.row_number().over(equal).alias("place"), F.lead(F.lit(1), k).over(equal).isNull().alias("seeks"),
    ), "neighbours")
    _count(points, k)
    between = _distinct_knn(points.where("place = 1"), k, block_size, n_pivots, seed)
    first = points.where(F.col("place") <= k + 1).select("of_horizon", "of_id", F.col("horizon").alias("nb_horizon"), F.col("id").alias("nb_id"))
    others = between.select(F.col("horizon").alias("to_horizon"), F.col("id").alias("to_id"), F.col("nb_horizon").alias("of_horizon"), F.col("nb_id").alias("of_id"), "distance")
    others = others.join(first, ["of_horizon", "of_id"]).select(F.col("to_horizon").alias("of_horizon"), F.col("to_id").alias("of_id"), "nb_horizon", "nb_id", "distance")
    lists = others.unionByName(first.withColumn("distance", F.lit(0.0)))
    found = points.select("horizon", "id", "of_horizon", "of_id").join(lists, ["of_horizon", "of_id"])
    return _best(found.where("horizon != nb_horizon or id != nb_id"), k)
