"""Passages that documents share, found by seeds and removed word by word.

A passage of ``least_words`` words counts as repeated when the same words also stand anywhere
else, in another document or in the same one. Seeds are short runs of words picked by winnowing:
every passage picks the run with the smallest hash inside it, so equal passages pick the same
one, and only about one run in fifteen is a seed. Documents meet on equal seeds, and a match is
extended to both sides of its seed:

1. Seeds are compared with all passages around them at once. Where two places agree in full, as
   in copies, all those passages repeat, and one place stands for all in what follows.
2. Seeds whose surroundings differ are extended passage by passage, so that repeats end at the
   very word at which the texts part.

Work grows with the number of words, not with the number of pairs of places that share a seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.shingles import WHITE_SPACE, mix, text_buffer, text_chunks
from motorlens.llm.word_runs import slice_hasher, spaced_words
from motorlens.session import materialize

LEAST_WORDS = 35
SEED_WORDS = 8
_BLOCK = 1 << 16  # passages whose seeds are picked at a time

_SEEDS = "id long, text_key long, seeds array<struct<first:int,passages:int,seed:long,around:long>>"
_PASSAGES = "id long, text_key long, first int, seed long, passage long"


def pick_seeds(runs: np.ndarray, passages: np.ndarray, width: int) -> np.ndarray:
    """For each passage (by its first word), the first word of its seed: the leftmost of the
    smallest of ``width`` hashes."""
    out = np.empty(len(passages), dtype=np.int64)
    if len(passages):
        windows = np.lib.stride_tricks.sliding_window_view(runs, width)
        for k in range(0, len(passages), _BLOCK):
            at = passages[k : k + _BLOCK]
            out[k : k + _BLOCK] = at + windows[at].argmin(axis=1)
    return out


def _find_seeds(least: int, seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(2)):
                spaced, starts, ends, words = spaced_words(data, offsets, ~WHITE_SPACE)
                text = np.repeat(np.arange(len(words)), words)
                left = np.repeat(np.cumsum(words), words) - np.arange(len(text))
                passages = np.flatnonzero(left >= least)
                hashes = slice_hasher(spaced)
                runs = hashes(starts[: len(text) - seed_words + 1], ends[seed_words - 1 :]) if len(passages) else np.zeros(0, dtype=np.uint64)
                seeds = pick_seeds(runs, passages, least - seed_words + 1)
                # Passages in a row with one seed: they span the words around it.
                new = np.flatnonzero(np.diff(seeds, prepend=-1) | np.diff(text[passages], prepend=-1))
                first, count = passages[new], np.diff(np.append(new, len(passages)))
                seed = seeds[new]
                around = mix(hashes(starts[first], ends[first + count + least - 2]) + mix(((seed - first) << 32 | count).astype(np.uint64)))
                begins = np.cumsum(words) - words
                per_text = np.searchsorted(text[first], np.arange(len(words) + 1))
                found = pa.StructArray.from_arrays(
                    [pa.array(first - begins[text[first]], pa.int32()), pa.array(count, pa.int32()), pa.array(runs[seed].view(np.int64)), pa.array(around.view(np.int64))],
                    names=["first", "passages", "seed", "around"],
                )
                lists = pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), found)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], batch.column(1)[row:end], lists], names=["id", "text_key", "seeds"])

    return run


def _extend(least: int):
    """Hashes of the passages around the given seeds of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, offsets = text_buffer(batch.column(2)[i : i + 1])
                spaced, starts, ends, _ = spaced_words(data, offsets, ~WHITE_SPACE)
                first, count, seed = (x.to_numpy() for x in batch.column(3)[i : i + 1].flatten().flatten())
                at = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                hashes = slice_hasher(spaced)(starts[at], ends[at + least - 1])
                same = [pa.array(np.full(len(at), batch.column(k)[i].as_py() or 0)) if batch.column(k)[i].is_valid else pa.nulls(len(at), pa.int64()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(at, pa.int32()), pa.array(np.repeat(seed, count)), pa.array(hashes.view(np.int64))], names=["id", "text_key", "first", "seed", "passage"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text outside its spans, joined by one space."""
    for batch in batches:
        kept, sizes, removed = [], [], []
        spans = batch.column(2)
        for i in range(batch.num_rows):
            data, offsets = text_buffer(batch.column(1)[i : i + 1])
            spaced, starts, _, words = spaced_words(data, offsets, ~WHITE_SPACE)
            n = int(words[0])
            stay = np.ones(n, dtype=bool)
            if spans[i].is_valid:
                first, end = (x.to_numpy() for x in spans[i : i + 1].flatten().flatten())
                depth = np.zeros(n + 1, dtype=np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, end, -1)
                stay = np.cumsum(depth[:-1]) == 0
            lengths = np.diff(np.append(starts, len(spaced)))
            kept.append(spaced[np.repeat(stay, lengths)][:-1].tobytes())
            sizes.append(n)
            removed.append(n - int(stay.sum()))
        texts = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), texts], names=["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept) for every document: its words outside repeated passages.

    Words are runs of anything but ASCII white space and compare exactly. Every place of a
    repeated passage is removed, the first one too. Passages are judged on the input, not on
    what is left of it.

    Null and empty texts have no words, and texts shorter than a passage stay whole. Repeated
    rows are places of their own, so both lose what they share; so do rows that repeat an id or
    have none. Other columns are ignored.
    """
    key = ["id", "text_key"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = materialize(rows.mapInArrow(_find_seeds(least_words, seed_words), _SEEDS), "repeat-seeds")
    seeds = found.select(*key, F.inline("seeds"))
    classes = materialize(seeds.groupBy("seed", "around").agg(F.count("*").alias("places"), F.min(F.struct(*key, "first", "passages")).alias("one")), "repeat-classes")

    copied = seeds.join(classes.where("places > 1").select("seed", "around"), ["seed", "around"], "left_semi")
    copied = copied.select(*key, "first", (F.col("first") + F.col("passages") + (least_words - 1)).alias("end"))

    unlike = classes.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    open_seeds = classes.join(unlike, "seed", "left_semi").select("one.*", "seed").groupBy(*key).agg(F.collect_list(F.struct("first", "passages", "seed")).alias("seeds"))
    same_text = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["text_key"] == b["text_key"])
    texts = rows.join(open_seeds, same_text(rows, open_seeds)).select(rows["id"], rows["text_key"], "text", "seeds")
    passages = materialize(texts.mapInArrow(_extend(least_words), _PASSAGES), "repeat-passages")
    repeated = passages.groupBy("seed", "passage").agg(F.count("*").alias("n")).where("n > 1").select("seed", "passage")
    extended = passages.join(repeated, ["seed", "passage"], "left_semi").select(*key, "first", (F.col("first") + least_words).alias("end"))

    spans = copied.union(extended).groupBy(*key).agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    return rows.join(spans, same_text(rows, spans), "left").select(rows["id"], "text", "spans").mapInArrow(_cut, "id long, n_words long, n_removed long, kept string")
