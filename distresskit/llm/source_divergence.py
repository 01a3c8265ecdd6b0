"""How differently the sources of a language use its words.

Every pair of sources of a language is compared over all its frequent terms. The
work is a cube of (source, source, term), cut into cells: a block of sources
meets another one over a block of terms. Each slice (sources by terms) is copied
to the cells that need it, a cell adds up the differences of its pairs over its
terms, and the sums of all cells of a pair are added at the end. So neither the
number of terms nor that of sources has to fit in one task.

Texts are counted once. Shares are whole numbers (billionths), so the result does
not depend on the order in which anything is added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distresskit.llm.arrays import text_blocks
from distresskit.llm.frames import join_small
from distresskit.session import materialize

TEXT_BYTES = 4 << 20
SOURCE_BLOCK, TERM_BLOCK = 64, 4096

#: A-Z in lower case, other letters and all bytes beyond ASCII as they are, the rest as spaces.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents with it, by language and source.

    A term is a run of ASCII letters and characters beyond ASCII. Each group
    also has a row with the empty term, which counts its documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for row, offsets, data in text_blocks(batch.column("text"), TEXT_BYTES):
                n = len(offsets) - 1
                texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[data]))
                pieces = pc.split_pattern(texts, " ")  # gives every text an empty piece or a term
                coded = pieces.flatten().dictionary_encode()
                terms = pa.concat_arrays([coded.dictionary, pa.array([""], coded.dictionary.type)])
                ids = coded.indices.to_numpy().astype(np.int64)
                filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[ids]
                doc = np.repeat(np.arange(n), pieces.value_lengths().to_numpy())[filled]
                # One row for each document and term; the last number stands for the document itself.
                used = np.concatenate((doc * len(terms) + ids[filled], np.arange(1, n + 1) * len(terms) - 1))
                used, times = np.unique(used, return_counts=True)
                key = groups[row + used // len(terms)] * len(terms) + used % len(terms)
                key, place = np.unique(key, return_inverse=True)
                group, term = np.divmod(key, len(terms))
                occurrences, docs = np.bincount(place, times, len(key)).astype(np.int64), np.bincount(place, minlength=len(key))
                yield pa.RecordBatch.from_arrays(
                    [
                        lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                        terms.take(pa.array(term)).cast(pa.string()), pa.array(occurrences), pa.array(docs),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """1 and the billionths that ``n + 5`` is of ``total`` and 5 for each term; exact for any count."""
    return F.expr(f"1 + cast(1000000000 as decimal(10)) * cast({n} + 5 as decimal(20)) div nullif(cast({total} + 5 * n_terms as decimal(20)), 0)")


def _differences(cell: pa.Table) -> pa.Table:
    """Add up the differences of shares over one block of terms, for each pair of sources of two blocks."""
    width, own = cell["width"][0].as_py(), cell["own"].to_numpy()
    shares = np.repeat(cell["absent"].to_numpy()[:, None], width, axis=1)
    for row, places, values in zip(shares, cell["places"], cell["shares"]):
        row[places.values.to_numpy()] = values.values.to_numpy()
    low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    values = np.array([abs(shares[right] - shares[i]).sum(axis=1) for i in left])
    i, j = np.nonzero(left[:, None] < right if low == high else np.ones(values.shape, bool))
    sources = cell["source"].combine_chunks()
    return pa.table({"lang": cell["lang"].take(pa.array(left[i])), "source": sources.take(pa.array(left[i])), "item": sources.take(pa.array(right[j])), "value": values[i, j]})


def source_divergence(documents: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    Terms that at least ``least_docs`` documents of a language hold are kept.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows with part ``pair`` give the distance to every other source of the
    language (the sum of absolute differences of shares). Rows with part ``term``
    name up to ``top_terms`` terms that the source uses more than its language
    does, and by how much. Ranks go by value, then by item.

    ``documents`` needs ``text``, ``lang`` and ``source``; other columns are
    ignored, and null counts as empty text. Repeated rows all count. Sources
    without terms are compared as well, and where a language keeps no term all
    distances are 0. An empty table gives an empty result.
    """
    counts = materialize(count_terms(documents), "source-terms")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = materialize(terms.where(F.col("docs") >= least_docs).drop("docs"), "source-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))

    # Terms are dealt into blocks by hash and numbered within each.
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / TERM_BLOCK))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    terms = materialize(join_small(terms, langs, "lang").withColumn("block", block).withColumn("place", place), "source-terms")
    blocks = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("width"))

    found = materialize(join_small(counts.drop("docs"), terms, ["lang", "term"]), "source-terms")
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    groups = groups.withColumn("own", F.floor(number / SOURCE_BLOCK).cast("int"))
    groups = materialize(join_small(groups, materialize(langs, "source-terms"), "lang", "left").fillna(0, ["n_terms"]), "source-terms")

    shares = join_small(found, groups.select("lang", "source", "total"), ["lang", "source"]).withColumn("share", _share("n", "total"))
    shares = materialize(shares.withColumn("lang_share", _share("lang_n", "lang_total")).select("lang", "source", "term", "block", "place", "share", "lang_share"), "source-terms")

    # A slice is one source over one block of terms; it exists even where the source has none of them.
    slices = join_small(groups.withColumn("absent", F.coalesce(_share("0", "total"), F.lit(0))), materialize(blocks, "source-terms"), "lang", "left").fillna(0, ["block", "width"])
    used = shares.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("place", "share")).alias("used"))
    slices = slices.join(used, ["lang", "source", "block"], "left").withColumn("used", F.coalesce("used", F.array().cast(used.schema["used"].dataType)))
    last = groups.groupBy("lang").agg(F.max("own").alias("last"))
    cells = join_small(slices, materialize(last, "source-terms"), "lang").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    cells = cells.select(
        "lang", "source", "block", "width", "own", "absent", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.col("used.place").alias("places"), F.col("used.share").alias("shares"),
    )
    partial = cells.groupBy("lang", "low", "high", "block").applyInArrow(_differences, "lang string, source string, item string, value long")
    # Each cell names the two sources of a pair in the order in which its rows arrived.
    pairs = partial.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    above = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top_terms))
