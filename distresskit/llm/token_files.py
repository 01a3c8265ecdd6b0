"""Tokenised corpora as Parquet files that can be read in part.

Documents are stored in ascending order of ``doc_id``, one row each, with their
token ids as a list column. The ids are dictionary-encoded, so an id takes
about two bytes; row groups and pages have a set size, and Parquet's page
indexes let a reader fetch the ids of a few documents, or the lengths of all
of them, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from distresskit.llm.frames import join_small
from distresskit.llm.tokens import encoded_blocks, releasing_encoder

_FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2, row_group_bytes: int = 32 << 20, page_rows: int = 2000) -> None:
    """Encode every text and write the ids to ``folder``.

    ``documents`` needs ``doc_id`` (long) and ``text``; a null text counts as
    empty, and every document ends with ``end_id``. Rows that share a ``doc_id``
    stand next to each other, in order of their text; rows without one come
    first. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, ids, bounds in encoded_blocks(batch.column("text"), tokenizer, end_id):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, n), pa.array(np.full(n, part, np.int32)), pa.array(bounds[:-1] + start),
                        pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
                )
                start += len(ids)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(releasing_encoder(encode, tokenizer), _FILE_SCHEMA)
        .write.option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.row.count.limit", str(page_rows))
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents back: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before. Each file knows its own
    starts; only one row a file is added up here.
    """
    rows = spark.read.schema(_FILE_SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return join_small(rows, parts, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def with_checksum(rows: DataFrame) -> DataFrame:
    """Replace the last column, ``tokens``, by ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != "tokens"]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, bounds = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(crc, pa.int64())], [*kept, "ids_crc32"])

    return rows.mapInArrow(checksum, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "tokens") + ", ids_crc32 long")
