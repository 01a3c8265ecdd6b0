"""Finding benchmark items in documents, with Spark's own functions only.

A window that is similar to an item shares most of the item's word shingles. Of
all windows as long as the item, one that begins with a shared shingle, or ends
with the document, is the most similar: moving a window on past a shingle that
isn't shared loses nothing. Only such windows with enough shared shingles get a
64-bit SimHash of their words, as the items do. Fingerprints that differ in at
most ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks of bits, so a
join on the blocks finds all of them; the weighted similarity of the shingles
then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distresskit.llm.frames import join_small
from distresskit.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bits. Windows at the least similarity differ from their item in 7 bits on average, and in more than 18 once in 5,000 times.
RADIUS = 20


def _words(text: str) -> Column:
    """Words between white space, in lower case."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """A hash of the five words from each place on; of all words where there are fewer, and null without any."""
    places = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    found = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(F.size(words) >= SHINGLE_WORDS, found).when(F.size(words) > 0, F.array(F.xxhash64(words)))


def _simhash(words: str) -> Column:
    """Each bit is the one that most word hashes have there."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def with_bit(value: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return value.bitwiseOR(F.when(2 * ones > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _blocks(simhash: str) -> Column:
    """The fingerprint's bits in ``RADIUS + 1`` blocks, each with its number."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    bits = [F.shiftrightunsigned(simhash, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(x * (RADIUS + 1) + k for k, x in enumerate(bits)))


def _weights(shingles: str) -> Column:
    """How often each distinct shingle occurs."""
    distinct = F.array_distinct(shingles)
    return F.map_from_arrays(distinct, F.transform(distinct, lambda s: F.size(F.filter(shingles, lambda x: x == s))))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two maps from shingle to weight: the smaller weights by the larger ones."""
    def total(keys: Column, pick) -> Column:
        return F.aggregate(keys, F.lit(0), lambda n, s: n + pick(F.coalesce(F.element_at(a, s), F.lit(0)), F.coalesce(F.element_at(b, s), F.lit(0))))

    keys = F.array_union(F.map_keys(a), F.map_keys(b))
    return total(keys, F.least) / total(keys, F.greatest)


def _first_words(shared: str, places: str, length: str) -> Column:
    """Where windows of ``length`` shingles begin that hold enough of the ``shared`` places, which are in order."""
    enough = F.greatest(F.lit(1), F.floor(SIMILARITY * F.col(length))).cast("int")
    at_edge = F.greatest(F.lit(0), F.col(places) - F.col(length))
    inside = F.filter(shared, lambda at, i: (at < at_edge) & (F.get(shared, i + enough - 1) < at + F.col(length)))
    return F.when(F.size(shared) >= enough, F.concat(inside, F.array(at_edge)))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the documents that contain benchmark items, whole or nearly so.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. An item is found where a window of as
    many words, or the whole of a shorter document, has a weighted shingle
    similarity of at least 0.8 with it; case and white space make no difference.
    Items of fewer than five words are too short to be told from common phrases,
    so they are found only in documents that hold nothing else. Null and empty
    texts match nothing; repeated rows count once, and rows without an id are
    left out. With either table empty the result is empty.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``first_word``, the place
    of the best window in the document, for each document and item that match.
    """
    items = materialize(
        benchmark.where("item_id is not null").select("item_id", _words("text").alias("words")).distinct()
        .select("item_id", F.xxhash64("words").alias("version"), _simhash("words").alias("simhash"), _shingles("words").alias("shingles")).where("shingles is not null")
        .select("item_id", "version", "simhash", _blocks("simhash").alias("blocks"), F.size("shingles").alias("length"), _weights("shingles").alias("weights")),
        "decontamination",
    )
    anchors = items.select("item_id", "version", "length", F.explode(F.map_keys("weights")).alias("shingle"))
    texts = documents.where("doc_id is not null").select("doc_id", _words("text").alias("words"))
    places = F.greatest(F.lit(1), F.size("words") - (SHINGLE_WORDS - 1))
    hits = texts.select("doc_id", places.alias("places"), F.posexplode(_shingles("words")).alias("at", "shingle")).join(anchors, "shingle")
    starts = materialize(
        hits.groupBy("doc_id", "places", "item_id", "version", "length").agg(F.sort_array(F.collect_set("at")).alias("shared"))
        .select("doc_id", F.struct("item_id", "version", "length", _first_words("shared", "places", "length").alias("first_words")).alias("start"))
        .where("size(start.first_words) > 0").groupBy("doc_id").agg(F.collect_list("start").alias("starts")),
        "decontamination",
    )
    windows = (
        join_small(texts, starts, "doc_id").select("doc_id", "words", _shingles("words").alias("shingles"), F.explode("starts").alias("s"))
        .select("doc_id", "words", "shingles", "s.item_id", "s.version", "s.length", F.explode("s.first_words").alias("first_word"))
        .select(
            "doc_id", "item_id", "version", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("length")).alias("window_shingles"),
            F.slice("words", F.col("first_word") + 1, F.col("length") + (SHINGLE_WORDS - 1)).alias("window_words"),
        )
        .withColumn("window_simhash", _simhash("window_words")).drop("window_words").withColumn("window_blocks", _blocks("window_simhash"))
    )
    indexed = items.select("item_id", "version", "simhash", "blocks", "weights", F.explode("blocks").alias("block"))
    near = (
        windows.withColumn("block", F.explode("window_blocks")).join(indexed, ["item_id", "version", "block"])
        .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("window_simhash"))) <= RADIUS)
        .where(F.col("block") == F.get(F.array_intersect("window_blocks", "blocks"), F.lit(0)))  # a pair counts in the first block that it shares
    )
    scored = near.withColumn("window_weights", _weights("window_shingles")).withColumn("similarity", _similarity("window_weights", "weights"))
    # Filtered after the aggregation: before it, Spark would work out the weights anew for every shingle.
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best")).where(F.col("best.similarity") >= SIMILARITY)
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"))
