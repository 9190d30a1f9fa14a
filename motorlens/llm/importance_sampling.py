"""Importance resampling of documents towards a target collection.

Every run of words falls into one of a fixed number of buckets. A bucket's gain says how much
more common it is in the target texts than in the documents; a document's weight is the sum of
the gains of its features. The sum is taken over bit planes: the document's bucket counts and
the gains are both written as one bit per bucket and power of two, so that each pair of planes
adds its number of common bits times a power of two. Weights are exact integers. Adding noise of
the Gumbel distribution to them and keeping the highest scores draws documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.shingles import text_chunks
from motorlens.llm.word_runs import spaced_words
from motorlens.session import materialize

BUCKETS = 10_000
LEAST_WORDS = 20  # documents with fewer words are weighed, but never drawn
SEED = 2024
SCALE = 1_000  # weights and scores count thousandths of a natural logarithm

LONG_WORD = 64  # bytes; checksums of longer runs are taken one by one

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z become a-z
_INSIDE = np.zeros(256, dtype=bool)  # bytes of words: digits, letters and all beyond ASCII
_INSIDE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _crc_table() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC = _crc_table()


def _checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each slice of the bytes."""
    sizes = ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    order = np.argsort(-sizes, kind="stable")
    first = int(np.searchsorted(-sizes[order], -LONG_WORD))  # those before are longer
    at = starts[order]
    running = crc[first:]
    for k in range(int(sizes[order[first]]) if first < len(order) else 0):
        n = int(np.searchsorted(-sizes[order[first:]], -k))  # the slices with a byte k
        running[:n] = _CRC[(running[:n] ^ data[at[first : first + n] + k]) & 0xFF] ^ running[:n] >> 8
    out = np.empty(len(starts), dtype=np.int64)
    out[order[first:]] = running ^ 0xFFFFFFFF
    for i in order[:first]:
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def text_features(data: np.ndarray, offsets: np.ndarray, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and the number of words of each text."""
    spaced, starts, ends, words = spaced_words(data, offsets, _INSIDE, _FOLD)
    text = np.repeat(np.arange(len(words)), words)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(text))  # words from here to the text's end
    texts, found = [], []
    for n in range(1, most_words + 1):
        here = np.flatnonzero(left >= n)
        texts.append(text[here])
        found.append(_checksums(spaced, starts[here], ends[here + n - 1]) % buckets)
    return np.concatenate(texts), np.concatenate(found), words


def bucket_counts(texts: DataFrame, text_col: str = "text", most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all the texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                total += np.bincount(text_features(data, offsets, most_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source,
    one added to every count, rounded down."""
    whole_source, whole_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * whole_source / ((s + 1.0) * whole_target))) for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gains as bits, 64 buckets to a word (rows: planes), and what a bit of each plane
    counts. In two's complement, the last plane counts a negative power of two."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    planes = np.zeros((bits, -(-len(gains) // 64) * 64), dtype=bool)
    planes[:, : len(gains)] = gains >> np.arange(bits)[:, None] & 1
    worth = 1 << np.arange(bits, dtype=np.int64)
    worth[-1] *= -1
    return np.packbits(planes, axis=1, bitorder="little").view("<u8"), worth


def text_weights(text: np.ndarray, bucket: np.ndarray, texts: int, planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Sum of the gains of each text's features."""
    wide = planes.shape[1]
    place, times = np.unique(text * (wide * 64) + bucket, return_counts=True)
    word, bit = place >> 6, np.uint64(1) << (place & 63).astype(np.uint64)
    weights = np.zeros(texts, dtype=np.int64)
    for power in range(int(times.max(initial=0)).bit_length()):
        held = times >> power & 1 == 1
        at, bits = word[held], bit[held]
        if not len(at):
            continue
        first = np.flatnonzero(np.diff(at, prepend=-1))
        rows, row = np.unique(at[first] // wide, return_inverse=True)  # texts with a bit in this plane
        counts = np.zeros((len(rows), wide), dtype=np.uint64)
        counts[row, at[first] % wide] = np.bitwise_or.reduceat(bits, first)
        for plane, value in zip(planes, worth.tolist()):
            weights[rows] += np.bitwise_count(counts & plane).sum(axis=1, dtype=np.int64) * (value << power)
    return weights


def _weigh(planes: np.ndarray, worth: np.ndarray, most_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                text, bucket, words = text_features(data, offsets, most_words, buckets)
                features = np.bincount(text, minlength=end - first)
                weights = text_weights(text, bucket, end - first, planes, worth)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(words), pa.array(features), pa.array(weights)], names=["id", "n_words", "n_features", "weight"])

    return run


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    most_words: int = 1,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null for documents
    that are not drawn.

    Features are all runs of 1 to ``most_words`` words, repeats counted. ``percent`` of the
    documents with at least ``least_words`` words are drawn, rounded down. The noise of a score
    follows from the seed and the id alone, so a document keeps it in every run.

    Null and empty texts have no features and weight 0. Rows that repeat an id are weighed and
    ranked one by one, with the same noise; rows with a null id share the noise of an empty id
    and come last among equal scores. Without target texts, or without documents, gains follow
    from the added ones alone. Other columns are ignored.
    """
    source_counts, target_counts = (bucket_counts(df, col, most_words, buckets) for df, col in ((docs, text_col), (target, target_col)))
    planes, worth = gain_planes(bucket_gains(source_counts, target_counts))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weighed = rows.mapInArrow(_weigh(planes, worth, most_words, buckets), "id long, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= least_words), "importance-scores")

    # Places in the whole order: those in each sorted part, plus the sizes of the parts before.
    ordered = scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id"))
    parts = materialize(ordered.select("id", "n_features", "weight", "score", "eligible", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")), "importance-order")
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"), F.count_if("eligible").alias("may_be_drawn"))
    before = sizes.select(
        "part",
        F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.floor(F.sum("may_be_drawn").over(Window.partitionBy()) * percent / 100).alias("draws"),
    )
    rank = F.col("before") + F.col("place") + 1
    return parts.join(before, "part").select("id", "n_features", "weight", "score", F.when(F.col("eligible") & (rank <= F.col("draws")), rank).alias("rank"))
