"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature holds 60 MinHash values of 16 bits. It is cut into 10 chunks of 6 values. Two
signatures that differ in at most 19 places have a chunk with at most one difference
(pigeonhole), so each chunk is indexed once for every place that may differ: 60 keys per
document find every pair within that distance. At a similarity of 0.85 two documents
exceed the distance about three times in ten thousand. Pairs that share a key are weighed by
a longer sketch, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.llm.components import connected_components
from motorlens.llm.shingles import mix, shingle_hashes, shingle_sets, text_chunks
from motorlens.session import materialize

CHUNKS, CHUNK_VALUES = 10, 6
VALUES = CHUNKS * CHUNK_VALUES
SKETCH_VALUES = 960  # the 60 indexed values and more, 2 bits of each
SKETCH_WORDS = SKETCH_VALUES // 30  # longs of 30 values each
FIRST_WORDS = 8  # of a sketch, compared before the rest

_rng = np.random.default_rng(5)
_ORDERS = _rng.integers(1, 1 << 63, SKETCH_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_FACTORS = _rng.integers(1, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_SALTS = _rng.integers(1, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64)

_SIGNED = "id long, n_shingles long, set_a long, set_b long, sketch array<long>, chunks array<long>, keys array<long>"


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """16-bit MinHash values (rows: texts, columns: orders) of non-empty shingle runs."""
    out = np.empty((len(at) - 1, SKETCH_VALUES), dtype=np.uint64)
    for k, order in enumerate(_ORDERS):
        out[:, k] = np.minimum.reduceat(hashes * order, at[:-1])
    return mix(out) >> np.uint64(48)


def index_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every whole chunk, and one key per chunk and place that may differ: a hash
    of the chunk's other values."""
    parts = (values[:, :VALUES].reshape(-1, CHUNKS, CHUNK_VALUES) + np.uint64(1)) * _KEY_FACTORS
    whole = parts.sum(axis=2, keepdims=True, dtype=np.uint64)
    return mix(whole).reshape(-1, CHUNKS), mix(whole - parts + _KEY_SALTS).reshape(-1, VALUES)


def sketches(values: np.ndarray) -> np.ndarray:
    """The low 2 bits of all values, 30 to a long."""
    low = (values & np.uint64(3)).reshape(-1, SKETCH_WORDS, 30)
    return (low << (np.arange(30, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)


def _lists(rows: np.ndarray, empty: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, empty ones where there is no row."""
    sizes = np.where(empty, 0, rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(rows.ravel().view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column(1)):
            hashes, at = shingle_hashes(data, offsets)
            empty = np.diff(at) == 0
            sizes, sums, mixed = (np.zeros(end - first, dtype=np.int64) for _ in range(3))
            for i in np.flatnonzero(~empty):
                found = np.unique(hashes[at[i] : at[i + 1]])
                sizes[i] = len(found)
                sums[i], mixed[i] = found.view(np.int64).sum(), mix(found).view(np.int64).sum()
            starts = np.append(at[:-1][~empty], at[-1])
            values = signatures(hashes, starts) if len(starts) > 1 else np.empty((0, SKETCH_VALUES), dtype=np.uint64)
            lists = [_lists(rows, empty) for rows in (sketches(values), *index_keys(values))]
            columns = [batch.column(0)[first:end], pa.array(sizes), pa.array(sums), pa.array(mixed), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_a", "set_b", "sketch", "chunks", "keys"])


def _differing(x: Column) -> Column:
    """How many 2-bit values of a long are not zero."""
    return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def _similar_sketches(a: str, b: str, threshold: Fraction) -> Column:
    """Whether two sketches differ in no more places than a pair at the threshold does, but
    for less than one such pair in ten thousand. The first longs rule most pairs out."""
    apart = 0.75 * float(1 - threshold)  # two unlike values share their 2 bits once in four
    limit = lambda values: int(values * apart + 3.8 * (values * apart * (1 - apart)) ** 0.5)
    first = [_differing(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(FIRST_WORDS)]
    every = F.aggregate(F.zip_with(a, b, lambda x, y: _differing(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (sum(first[1:], first[0]) <= limit(FIRST_WORDS * 30)) & (every <= limit(SKETCH_VALUES))


def _confirm(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            names, a_texts = batch.column(0).to_pylist(), batch.column(2)
            keep = np.zeros(len(names), dtype=bool)
            for i, other in enumerate(shingle_sets(batch.column(3))):
                if last is None or last != names[i]:
                    last, last_set = names[i], next(shingle_sets(a_texts[i : i + 1]))
                shared = len(np.intersect1d(last_set, other, assume_unique=True))
                keep[i] = shared > 0 and shared * threshold.denominator >= threshold.numerator * (len(last_set) + len(other) - shared)
            mask = pa.array(keep)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(mask), batch.column(1).filter(mask)], names=["a", "b"])

    return run


def _may_link(a: str, b: str, threshold: Fraction) -> Column:
    """Whether sizes and sketches (``n_a``, ``s_a`` and so on) allow a link."""
    sizes = F.least(f"n_{a}", f"n_{b}") * threshold.denominator >= F.greatest(f"n_{a}", f"n_{b}") * threshold.numerator
    return sizes & _similar_sketches(f"s_{a}", f"s_{b}", threshold)


def _confirmed_links(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets reach the threshold."""
    text = lambda side: texts.select(F.col("id").alias(side), F.col("text").alias(f"t_{side}"))
    full = pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "t_a", "t_b")
    return full.mapInArrow(_confirm(threshold), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: Fraction = Fraction(85, 100)) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents link when their sets of five-word shingles have at least ``threshold`` of
    their union in common. Documents with equal sets are one class, whose smallest id stands
    for all. Within an index key every class is compared with one leader, the member that
    shares its keys with most others: of many edited copies, the original. Then classes that
    share a key but no group yet are compared in full. So a large group of copies costs a
    few comparisons per member, and no link between groups is lost.

    Null and empty texts have no shingles and link with nothing. Rows with a null id keep a
    null component and are kept. Rows that repeat an id are separate texts of one document:
    their groups join. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(rows.mapInArrow(_sign, _SIGNED), "near-duplicates")
    same = ["n_shingles", "set_a", "set_b"]
    classes = materialize(signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("rep")), "near-duplicates")
    heads = materialize(signed.join(classes.withColumnRenamed("rep", "id"), [*same, "id"], "left_semi"), "near-duplicates")
    keys = heads.select("id", F.posexplode("keys").alias("place", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    index = materialize(keys.join(shared, "key"), "near-duplicates")
    typical = index.groupBy("id").agg(F.sum("size").alias("company"))
    leaders = index.join(typical, "id").groupBy("key").agg(F.max(F.struct("company", (-F.col("id")).alias("back"))).alias("top")).select("key", (-F.col("top.back")).alias("leader"))
    about = materialize(heads.select("id", F.col("n_shingles").alias("n"), F.col("sketch").alias("s"), "chunks").join(typical, "id", "left_semi"), "near-duplicates")
    texts = materialize(rows.join(about, "id", "left_semi"), "near-duplicates")
    side = lambda name: about.select(*(F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in ("id", "n", "s")))

    led = index.join(leaders, "key").where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    near = led.join(side("b"), "b").join(side("a"), "a").where(_may_link("a", "b", threshold)).select("a", "b")
    groups = materialize(connected_components(_confirmed_links(near, texts, threshold), "near-duplicates"), "near-duplicates")

    grouped = index.join(groups, "id", "left").select("key", "place", "id", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    apart = grouped.join(mixed.select("key", "first"), "key").join(about, "id")
    apart = materialize(apart.withColumn("chunk", F.get("chunks", F.floor(F.col("place") / CHUNK_VALUES).cast("int"))).drop("chunks"), "near-duplicates")
    strays = apart.where("component <> first").select("key", "place", F.col("chunk").alias("chunk_a"), F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("n").alias("n_a"), F.col("s").alias("s_a"))
    others = apart.select("key", F.col("chunk").alias("chunk_b"), F.col("id").alias("b"), F.col("component").alias("of_b"), F.col("n").alias("n_b"), F.col("s").alias("s_b"), (F.col("component") == F.col("first")).alias("main"))
    once = (F.col("chunk_a") != F.col("chunk_b")) | (F.col("place") % CHUNK_VALUES == 0)  # equal chunks share all their keys
    may_link = (strays["key"] == others["key"]) & (F.col("of_a") != F.col("of_b")) & (F.col("main") | (F.col("a") < F.col("b"))) & once & _may_link("a", "b", threshold)
    bridges = _confirmed_links(strays.join(others, may_link).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, threshold)

    members = signed.join(classes, same).where("id <> rep").select(F.col("rep").alias("a"), F.col("id").alias("b"))
    star = groups.select(F.col("component").alias("a"), F.col("id").alias("b"))
    components = connected_components(members.union(star).union(bridges), "near-duplicates")
    return (
        signed.select("id", "n_shingles")
        .join(components, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
