"""A quality classifier learned from trusted positives and unlabelled text.

Each text becomes a few measures of its characters and words. A measure is
looked up in a table of steps, and the score is the logistic function of the
steps' sum. Training never asks for bad examples: the unlabelled texts are a mix
of good and bad ones, so with the share of good ones known, their risk less that
of the positives is the risk on bad ones. That difference can't be negative in
truth; where it becomes so, the model fits noise, and the step is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distresskit.llm.arrays import text_blocks, words

SAMPLE_ROWS = 15_000  # of positives, and as many unlabelled, about
HOLD_OUT = 5  # every fifth document, by checksum, is kept from training
THRESHOLD = 0.3
STEPS = 16

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "mark": b"!?", "sentence": b".,;:'\"-()", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t\r\f\v", "line": b"\n",
}


def measures(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Measures of each text, block by block: (first row, one row for each text)."""
    tables = [np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in _CLASSES.values()]
    for row, offsets, data in text_blocks(column):
        hashes, first, last, before = words(offsets, data)
        size, count = np.maximum(1, np.diff(offsets)), np.diff(before)

        def share(flags: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
            total = np.concatenate(([0], np.cumsum(flags)))
            return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(1, of)

        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(before[:-1], before[1:])])
        yield row, np.stack(
            [
                *(share(t[data], offsets, size) for t in tables), share(data >= 128, offsets, size),
                share(again, before, count), distinct / np.maximum(1, count), distinct / np.maximum(1, count) ** 0.85, np.log1p(count), share(last - first, before, count),
            ],
            axis=1,
        )


class Model(NamedTuple):
    """Edges of the steps of each measure, and the weight of each step."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float

    def steps(self, x: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)]
        return np.stack(found, axis=1) + np.arange(x.shape[1]) * STEPS

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.steps(x)].sum(axis=1) + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.2, decay: float = 1e-5) -> Model:
    """Minimise the non-negative unbiased risk of a logistic model by Adam.

    ``prior`` is the share of positives among the unlabelled rows. Without
    positives or unlabelled rows every score is the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    width = (positive.shape[1] if positive.ndim == 2 else unlabelled.shape[1] if unlabelled.ndim == 2 else 0)
    bias = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros((width, STEPS - 1)), np.zeros(width * STEPS), bias)
    edges = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0, 1, STEPS + 1)[1:-1], axis=0).T
    model = Model(edges, np.zeros(width * STEPS), bias)
    rows = [model.steps(positive), model.steps(unlabelled)]
    parameters = np.append(model.weights, bias)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for t in range(1, rounds + 1):
        p, u = (1 / (1 + np.exp(-np.clip(parameters[r].sum(axis=1) + parameters[-1], -30, 30))) for r in rows)
        # Logistic loss: -log(s) on positives as positives, -log(1 - s) as negatives.
        negative_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        if negative_risk >= 0:
            slopes = [prior * (p - 1) / len(p) - prior * p / len(p), u / len(u)]
        else:
            slopes = [prior * p / len(p), -u / len(u)]
        gradient = decay * parameters
        gradient[-1] = sum(s.sum() for s in slopes)
        for r, s in zip(rows, slopes):
            gradient[:-1] += np.bincount(r.ravel(), np.repeat(s, r.shape[1]), minlength=len(parameters) - 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parameters = parameters - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return Model(edges, parameters[:-1], float(parameters[-1]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HOLD_OUT == 0, F.lit(False))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, x in measures(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("trusted").slice(row, len(x)), pa.array(list(x), pa.list_(pa.float64()))], ["trusted", "measures"])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from documents labelled 1 and from unlabelled text, outside the held-out fifth.

    About ``sample_rows`` of either kind are used, chosen by a hash of
    ``doc_id``. The class prior is the share of 1 among the labels.
    """
    known = labels.select(F.col("doc_id").cast("long"), "quality").where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    count = known.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(~held_out())
    total = texts.select("doc_id").count()
    good, prior = count["good"] or 0, (count["good"] or 0) / max(1, count["n"])

    def sampled(rows: int, salt: int):
        return F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(salt)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(1, rows)))

    positives = texts.join(known.where((F.col("quality") == 1) & sampled(good, 1)).select("doc_id").distinct(), "doc_id", "left_semi").select("text", F.lit(True).alias("trusted"))
    others = texts.where(sampled(total, 2)).select("text", F.lit(False).alias("trusted"))
    rows = positives.union(others).mapInArrow(_measure, "trusted boolean, measures array<double>").toArrow()
    trusted = rows["trusted"].to_numpy()
    x = rows["measures"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.empty((0, 0))
    return fit(x[trusted.astype(bool)], x[~trusted.astype(bool)], prior)


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text from 0 to 1; higher means better.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. A null text counts
    as empty and gets a score like any other. Labels that are null or name no
    document have no effect, and without labels every score is the same. Repeated
    rows are repeated; an empty table gives an empty result.

    Returns ``doc_id``, ``held_out`` (never used in training), ``score`` and
    ``predicted``: 1 from a score of 0.3 on.
    """
    model = train(documents, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, x in measures(batch.column("text")):
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, len(x)) for c in ("doc_id", "held_out")), pa.array(model.score(x))], ["doc_id", "held_out", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    scored = texts.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents with a score of at least 0.3, with all their columns; the model is that of ``score_quality``."""
    model = train(documents, labels, sample_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(x) >= THRESHOLD for _, x in measures(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(good))) if good else batch

    return documents.mapInArrow(keep, documents.schema)
