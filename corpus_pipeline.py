"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before has kept. The first four return documents with all their columns, the
last one the packed pieces. ``doc_id`` identifies a document; rows without one
are never taken out as copies or leaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from distresskit.llm.decontamination import find_benchmark_items
from distresskit.llm.exact_index import find_exact_copies
from distresskit.llm.frames import join_small
from distresskit.llm.packing import pack_documents
from distresskit.llm.quality import keep_good
from distresskit.llm.similar_sets import near_duplicate_groups
from distresskit.llm.tokens import default_tokenizer
from distresskit.session import materialize
from distresskit.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_small(docs, materialize(rejected.select("doc_id").distinct(), "corpus"), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, base_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return _without(docs, find_exact_copies(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, find_benchmark_items(docs, read_table(spark, base_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
