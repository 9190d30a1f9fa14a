"""Near-duplicate vectors by neighbour-graph descent.

A neighbour graph starts from random projections: vectors are sorted along several random
orders and each run of neighbours in an order is compared with itself. Descent then joins
the neighbours of each vector's neighbours until lists stop improving. Pairs at or above
the threshold become links. A list whose every place holds a link is saturated: it may hide
further links, so counts come from an enlarged list, the vector's whole linked group,
compared in blocks. An audit measures recall on a bounded set of vectors against all
others. Where these show few links, links found in fresh orders are checked too. Further
orders follow until recall is met; if it never is, the job fails.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.components import connected_components
from motorlens.session import materialize

ORDERS = 10  # random orders in a pass
LEAST_PLANES = 10  # sign bits that lead an order
RUN = 256  # vectors compared with each other at a place in an order
NEIGHBOURS = 8
MAX_DESCENTS = 6
LEAST_CHANGE = 0.001  # share of list places that a descent must still improve
AUDITED = 512  # vectors compared with all others
MIN_RECALL = 0.999
LEAST_LINKS = 1000  # true links that recall is measured on, if there are as many
MAX_PASSES = 12
BLOCK = 1024  # members of a group in one block


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.Table]:
    """Tables of ``length`` consecutive rows; the last may be shorter."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= length:
            table = pa.Table.from_batches(held).combine_chunks()
            whole = rows - rows % length
            yield from (table.slice(at, length) for at in range(0, whole, length))
            held, rows = table.slice(whole).to_batches(), rows - whole
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _by_dimension(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, unit vectors) of each vector length in a table with columns id and vector."""
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    for size in np.unique(sizes):
        rows = pa.array(np.flatnonzero(sizes == size))
        yield table["id"].combine_chunks().take(rows).to_numpy(), unit_rows(vectors.take(rows))


def sign_bits(count: int) -> int:
    """Sign bits for so many vectors: those that agree in all bits fit into a run, at any size."""
    return max(LEAST_PLANES, math.ceil(math.log2(max(1, count) / (RUN / 2))))


def _order_rows(seed: int, bits: int):
    """Each vector once per random order, with its place in it: sign bits, then a projection."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                units = unit_rows(part.column(1))
                for order in range(ORDERS):
                    planes = np.random.default_rng([seed, order, int(size)]).standard_normal((int(size), bits + 1))
                    sides = units @ planes
                    code = ((sides[:, :bits] > 0) << np.arange(bits)).sum(axis=1)
                    lead = pa.array(np.full(part.num_rows, order, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([lead, pa.array(code.astype(np.int64)), pa.array(sides[:, bits]), *part.columns], names=["part", "code", "place", "id", "vector"])

    return run


def _neighbours_in_runs(threshold: float):
    """The nearest neighbours of each vector in its run. Links of a run also come as a star
    per linked group, so that a group larger than the lists stays whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, RUN):
            for ids, units in _by_dimension(table):
                n = len(ids)
                if n < 2:
                    continue
                near = units @ units.T
                np.fill_diagonal(near, -2)
                k = min(NEIGHBOURS, n - 1)
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                u, v = np.repeat(np.arange(n), k), best.ravel()
                linked = near >= threshold
                low = np.arange(n)
                while True:
                    lower = np.minimum(low, np.where(linked, low, n).min(axis=1))
                    if (lower == low).all():
                        break
                    low = lower
                tied = np.flatnonzero(linked.any(axis=1))
                through = np.where(linked[tied] & (low[tied][:, None] == low), np.arange(n), n).min(axis=1)
                u, v = np.concatenate([u, tied]), np.concatenate([v, through])
                yield pa.RecordBatch.from_arrays([pa.array(ids[u]), pa.array(ids[v]), pa.array(near[u, v])], names=["u", "v", "near"])

    return run


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of vectors that share a middle and are nearer than the farthest place in the
    first one's list."""
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        middles = table["middle"].to_numpy()
        sizes = table["vector"].combine_chunks().value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            part = table.take(pa.array(rows))
            ids, floor = part["id"].to_numpy(), part["floor"].to_numpy()
            units = unit_rows(part["vector"].combine_chunks())
            starts = np.flatnonzero(np.r_[True, middles[rows][1:] != middles[rows][:-1]])
            counts = np.diff(np.r_[starts, len(rows)])
            for count in np.unique(counts[counts > 1]):
                at = starts[counts == count][:, None] + np.arange(count)
                group = units[at]
                near = group @ group.transpose(0, 2, 1)
                g, i, j = np.nonzero(near > floor[at][:, :, None])
                a, b = ids[at[g, i]], ids[at[g, j]]
                other = a != b
                yield pa.RecordBatch.from_arrays([pa.array(a[other]), pa.array(b[other]), pa.array(near[g, i, j][other])], names=["u", "v", "near"])

    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < 20_000:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        middles = table["middle"].to_numpy()
        whole = int(np.searchsorted(middles, middles[-1]))
        if whole:
            yield from compare(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if held:
        yield from compare(pa.Table.from_batches(held).combine_chunks())


def _nearest(edges: DataFrame, key: str, other: str, count: int) -> DataFrame:
    """The ``count`` nearest rows of each key. Spark limits each task's rows before the
    shuffle, so a vector that is near to very many costs no more than others."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("near"), other))
    return edges.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _descend(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Better neighbours found through shared neighbours."""
    back = _nearest(graph, "v", "u", NEIGHBOURS)
    middles = graph.select(F.col("u").alias("middle"), F.col("v").alias("id")).union(back.select(F.col("v").alias("middle"), F.col("u").alias("id"))).distinct()
    floors = graph.groupBy(F.col("u").alias("id")).agg(F.when(F.count("*") < NEIGHBOURS, F.lit(-2.0)).otherwise(F.min("near")).alias("floor"))
    rows = middles.join(vectors.join(floors, "id"), "id").select("middle", "id", "floor", "vector")
    rows = rows.repartition("middle").sortWithinPartitions("middle")
    return rows.mapInArrow(_join_neighbours, "u long, v long, near double").distinct()


def _count_block(threshold: float):
    """Links of the members of one pair of blocks, weighted by the copies of each vector."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy().astype(np.float64)
        first, same = rows["block"].to_numpy() == rows["i"].iloc[0], rows["i"].iloc[0] == rows["j"].iloc[0]
        units = unit_rows(pa.array(rows["vector"].tolist()))
        if same:
            found = ((units @ units.T >= threshold) | np.eye(len(ids), dtype=bool)) @ copies - 1
            return pd.DataFrame({"id": ids, "links": found.astype(np.int64)})
        linked = units[first] @ units[~first].T >= threshold
        out = np.concatenate([linked @ copies[~first], copies[first] @ linked])
        return pd.DataFrame({"id": np.concatenate([ids[first], ids[~first]]), "links": out.astype(np.int64)})

    return run


def _link_counts(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, links): exact link counts inside each group, without listing the pairs."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(vectors, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select("component", "id", "copies", "vector", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    counted = paired.groupBy("component", "i", "j").applyInPandas(_count_block(threshold), "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """(a, b): all links of AUDITED vectors, compared with every vector."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "vector").toArrow()
    chosen = list(_by_dimension(sample)) if sample.num_rows else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, units in _by_dimension(pa.Table.from_batches([batch])) if batch.num_rows else ():
                for some, theirs in chosen:
                    if theirs.shape[1] == units.shape[1]:
                        i, j = np.nonzero(theirs @ units.T >= threshold)
                        i, j = i[some[i] != ids[j]], j[some[i] != ids[j]]
                        yield pa.RecordBatch.from_arrays([pa.array(some[i]), pa.array(ids[j])], names=["a", "b"])

    return vectors.select("id", "vector").mapInArrow(run, "a long, b long")


def linked_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of a vector table.

    Two vectors link at a cosine of at least ``threshold``. Vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing, and neither do vectors of
    different lengths. Equal vectors are compared once and counted as often as they occur.
    Rows with a null id link with nothing and are kept. Rows that repeat an id count as
    links of each other when they are alike. Other columns are ignored. Raises RuntimeError
    when the measured recall stays too low.
    """
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & ~odd & F.exists("vector", lambda x: x != 0)
    valid = table.where(F.coalesce(usable, F.lit(False)))
    vectors = materialize(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "near-vectors")
    bits = sign_bits(vectors.count())

    def ordered(seed: int) -> DataFrame:
        placed = vectors.select("id", "vector").mapInArrow(_order_rows(seed, bits), "part int, code long, place double, id long, vector array<double>")
        placed = placed.repartitionByRange("part", "code", "place").sortWithinPartitions("part", "code", "place")
        return materialize(placed.mapInArrow(_neighbours_in_runs(threshold), "u long, v long, near double").distinct(), "near-vectors")

    audited = materialize(_audit(vectors, threshold), "near-vectors")
    few = audited.count() < LEAST_LINKS
    links, graph, fresh = None, None, None
    for done in range(MAX_PASSES):
        near = ordered(done) if fresh is None else fresh
        stars = near.where(F.col("near") >= threshold)
        graph = materialize(_nearest(near if graph is None else near.union(graph).distinct(), "u", "v", NEIGHBOURS), "near-vectors")
        for _ in range(MAX_DESCENTS):
            better = materialize(_descend(graph, vectors.select("id", "vector")), "near-vectors")
            stars = stars.union(better.where(F.col("near") >= threshold))
            after = materialize(_nearest(graph.union(better).distinct(), "u", "v", NEIGHBOURS), "near-vectors")
            changed, places = after.join(graph, ["u", "v"], "left_anti").count(), after.count()
            graph = after
            if changed <= LEAST_CHANGE * places:
                break
        links = stars if links is None else links.union(stars)
        groups = materialize(connected_components(links.select(F.col("u").alias("a"), F.col("v").alias("b")), "near-vectors"), "near-vectors")
        truth = audited
        if few:  # the next pass starts from these orders, so they know nothing of the groups
            fresh = ordered(done + 1)
            truth = truth.union(fresh.where((F.col("near") >= threshold) & (F.col("u") != F.col("v"))).select("u", "v"))
        side = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}"))
        checked = truth.join(side("a"), "a", "left").join(side("b"), "b", "left")
        found, there = checked.agg(F.count_if(F.col("of_a") == F.col("of_b")), F.count("*")).first()
        recall = found / there if there else 1.0
        if recall >= MIN_RECALL:
            break
    else:
        raise RuntimeError(f"near-duplicate vectors: recall {recall:.4f} on {there} links after {MAX_PASSES} passes, {MIN_RECALL} needed")
    counts = _link_counts(groups, vectors, threshold)
    heads = vectors.join(groups, "id", "left").join(counts, "id", "left")
    heads = heads.select("vector", F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.col("copies") - 1).alias("n_links"))
    linked = valid.join(heads, "vector").select("id", "n_links", "component_id")
    rest = table.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(rest).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
