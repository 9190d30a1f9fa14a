"""Benchmark passages in training texts, found with Spark SQL functions alone.

Texts and benchmark items are sets of five-word shingles. A window as long as an item can
only resemble it when both share a shingle, so windows are placed where a text shares one,
lined up with it. Each window gets a 64-bit SimHash. Eight blocks of 8 bits index the items'
fingerprints under every value within two bit flips: fingerprints within 23 bits always
share an entry. What is within that radius is then verified exactly: shared shingles,
weighted by how often they occur, over the weight of the union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_FLIPS = 8, 8, 2
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
_LANES = 0x0001000100010001  # every 16th bit of a long


def _words(text: Column) -> Column:
    """Lower-case words; white space and punctuation stand between them."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of the runs of five words, in order. The words are bound as the variable of an
    outer function, so that they are split once and not for every run."""
    runs = lambda words: F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    none = F.array().cast("array<bigint>")
    return F.transform(F.array(_words(text)), lambda words: F.when(F.size(words) >= SHINGLE_WORDS, runs(words)).otherwise(none))[0]


def _fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The SimHash of each key's shingles: bit by bit, what most of them have. Four counters
    share a long, so 16 sums count all 64 bits."""
    sums = [F.sum(F.shiftrightunsigned("shingle", k).bitwiseAND(F.lit(_LANES))).alias(f"sum_{k}") for k in range(16)]
    counted = rows.groupBy(*keys).agg(F.count("*").alias("size"), *sums)
    bits = [
        F.when(F.shiftrightunsigned(f"sum_{k}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.col("size"), F.shiftleft(F.lit(1).cast("long"), 16 * lane + k)).otherwise(F.lit(0).cast("long"))
        for k in range(16)
        for lane in range(4)
    ]
    return counted.select(*keys, "size", reduce(Column.bitwiseOR, bits).alias("simhash"))


def _blocks(simhash: Column) -> Column:
    """(block, value) of the 8 blocks of a fingerprint."""
    return F.array(*(F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(simhash, b * BLOCK_BITS).bitwiseAND(F.lit(0xFF)).cast("int").alias("value")) for b in range(BLOCKS)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): each document and benchmark item with a
    window of the document at least ``similarity`` alike, and where the best window starts.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` may hold nulls: null texts are
    empty, rows without an id are left out as they cannot be named. Items of fewer than five
    words have no shingles and match nothing. Repeated rows give the same pairs once; rows
    that share an id but not the text are compared each. Items of equal text each match.
    Other columns are ignored.
    """
    row, item = ["doc_id", "text_key"], ["item_id", "item_key"]
    items = benchmark.where("item_id is not null").select("item_id", F.xxhash64("text").alias("item_key"), _shingles(F.col("text")).alias("shingles")).where(F.size("shingles") > 0)
    items = items.dropDuplicates(item)
    parts = materialize(items.select(*item, F.size("shingles").alias("length"), F.posexplode("shingles").alias("offset", "shingle")), "benchmark-shingles")
    known = materialize(parts.select("shingle").distinct().coalesce(1), "benchmark-shingles")

    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), _shingles(F.col("text")).alias("shingles"))
    places = texts.select(*row, F.posexplode("shingles").alias("pos", "shingle"))
    hits = materialize(places.join(known, "shingle", "left_semi"), "benchmark-hits")

    lengths = parts.select("shingle", "offset", "length").distinct()
    windows = hits.join(lengths, "shingle").select(*row, F.greatest(F.col("pos") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct()
    windows = materialize(windows, "benchmark-windows")
    concerned = texts.join(windows.select(*row).distinct(), row, "left_semi").dropDuplicates(row)
    content = concerned.join(windows, row).select(*row, "start", "length", F.explode(F.slice("shingles", F.col("start") + 1, F.col("length"))).alias("shingle"))
    content = materialize(content, "benchmark-windows")

    window = [*row, "start", "length"]
    marked = _fingerprints(content, window).select(*window, "size", "simhash", F.inline(_blocks(F.col("simhash"))))
    flips = F.filter(F.sequence(F.lit(0), F.lit(255)), lambda x: F.bit_count(x) <= BLOCK_FLIPS)
    index = _fingerprints(parts, item).select(*item, F.col("size").alias("item_size"), F.col("simhash").alias("item_simhash"), F.inline(_blocks(F.col("simhash"))))
    index = index.withColumn("flip", F.explode(flips)).withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip")
    near = (F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS) & (F.least("size", "item_size") >= similarity * F.greatest("size", "item_size"))
    same_block = (marked["block"] == index["block"]) & (marked["value"] == index["value"])
    pairs = marked.join(index, same_block & near).select(*window, *item, "size", "item_size").distinct()

    held = content.groupBy(*window, "shingle").agg(F.count("*").alias("times"))
    wanted = parts.groupBy(*item, "shingle").agg(F.count("*").alias("item_times"))
    common = pairs.join(held.join(known, "shingle", "left_semi"), window).join(wanted, [*item, "shingle"])
    shared = common.groupBy(*window, *item, "size", "item_size").agg(F.sum(F.least("times", "item_times")).alias("shared"))
    alike = shared.withColumn("similarity", F.col("shared") / (F.col("size") + F.col("item_size") - F.col("shared"))).where(F.col("similarity") >= similarity)
    best = alike.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("first_word"))
