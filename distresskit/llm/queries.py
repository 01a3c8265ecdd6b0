"""Jobs on the text tables, each a function of ``(spark, base_dir)``.

``documents``, ``pages``, ``labels`` and ``benchmark`` are Parquet tables in
``base_dir``. Every job applies its operator to the whole table and returns one
row for each document, page, piece or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distresskit.llm.archives import read_archives, write_archives
from distresskit.llm.decontamination import find_benchmark_items
from distresskit.llm.exact_index import find_exact_copies
from distresskit.llm.frames import BROADCAST_ROWS
from distresskit.llm.packing import pack_documents
from distresskit.llm.page_text import extract_main_text
from distresskit.llm.personal_data import find_personal_data
from distresskit.llm.quality import score_quality
from distresskit.llm.repeated_spans import remove_repeated_spans
from distresskit.llm.rule_cascade import apply_rules, n_dup_lines, n_repeat_words, n_symbols, n_words, word_chars
from distresskit.llm.similar_sets import near_duplicate_groups
from distresskit.llm.source_divergence import source_divergence
from distresskit.llm.token_files import read_token_files, with_checksum, write_token_files
from distresskit.llm.tokens import default_tokenizer
from distresskit.llm.vector_codes import code_text, codebooks_digest, compress_vectors
from distresskit.session import materialize, run_dir
from distresskit.sources.tables import read_table


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def tokenised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return place, length and checksum of each."""
    folder = run_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), folder, default_tokenizer(), end_id=2)
    return with_checksum(read_token_files(spark, folder))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the spans taken out."""
    return remove_repeated_spans(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer(), end_id=0, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that contain benchmark items, and which."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    ``base_sha256`` covers the spans of the four common kinds, ``spans`` lists
    all of them and ``scores`` how sure each is.
    """
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = ("email", "ip", "card", "phone")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",").alias("scores"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and return what their records say."""
    records = read_archives(write_archives(read_table(spark, base_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of its exact copies stays, for each document."""
    return find_exact_copies(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for each document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in each document, and whether the quality rules keep it."""
    judged = apply_rules(read_table(spark, base_dir, "documents"), measures=(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept")).select(*judged.columns[:-1], "base_failed", "kept")


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence(read_table(spark, base_dir, "documents"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A short code for each embedding, its error, and the error of all embeddings with its label."""
    coded, codebooks = compress_vectors(read_table(spark, base_dir, "embeddings"))
    coded = materialize(coded, "vector-codes")
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"), "vector-codes")
    both = coded.join(F.broadcast(by_label) if by_label.count() <= BROADCAST_ROWS else by_label, F.col("label").eqNullSafe(F.col("of")))
    return both.select("vec_id", code_text(F.col("codes")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
