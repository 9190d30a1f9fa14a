"""Alignment of two tokenizers' ids over the same text.

Both tokenizers encode the whole text. Where a token of each ends at the same byte and the next
token of each begins with a space, the text is cut into windows, most of them one word. A window
is known by its ids alone, so each distinct one is aligned once and remembered. Inside a window,
every shared end closes a group; tokens of one group are linked.

How many documents link a pair of ids is counted over all documents. A block of documents then
gets the counts of the pairs that occur in it, so that no task holds those of the whole corpus.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.llm.shingles import text_chunks
from motorlens.session import materialize

KNOWN_WINDOWS = 400_000  # alignments that a worker remembers
LONG_WINDOW = 64  # ids; longer windows are aligned each time
MANY_LINKS = 4_096  # links of a group whose pairs are made distinct at once
ID_BITS = 20  # a linked pair is one number: the first id above these bits, the second in them
BLOCK_PAIRS = 1 << 19  # linked pairs of a block of documents, or of one document alone

_ALIGNED = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
_RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


# The word pattern of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Vocabulary:
    """The bytes of every id, their number, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(x) for x in tokens], dtype=np.int64)
        self.spaced = np.array([x[:1] == b" " for x in tokens], dtype=bool)

    def text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class ByteLevelTokenizer(_Vocabulary):
    """The byte-level BPE vocabulary of a tokenizers file. Its ids are in the order of its
    merges, so tiktoken reads them as ranks and gives the same ids in a third of the time.
    Special tokens in texts are plain text."""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        values = _byte_values()
        ranks = {bytes(values[c] for c in name): i for name, i in vocabulary.items() if all(c in values for c in name)}
        ranks.pop(b"<|endoftext|>", None)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)
        self.model = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer(_Vocabulary):
    """A sentencepiece model with byte fallback that puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        super().__init__([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in zip(ids, names)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode(text) for text in texts]


class Aligner:
    """Aligns the ids of two tokenizers, remembering windows by their ids."""

    def __init__(self, a: _Vocabulary, b: _Vocabulary):
        if max(len(a.tokens), len(b.tokens)) > 1 << ID_BITS:
            raise ValueError(f"vocabularies may have {1 << ID_BITS} ids at most")
        self.a, self.b = a, b
        # Every id as text with what may follow it: another id of its side, or the other side.
        self.names = [f"{i}{mark}" for v, marks in ((a, ",|"), (b, ",;")) for i in range(len(v.tokens)) for mark in marks]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []  # of each known window, as text
        self.counts = array("q")  # groups, links and stored pairs of each
        self.pairs = array("q")  # linked pairs of all known windows in a row
        self.times = array("q")  # and how many links each stands for

    def _pairs(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The linked pairs of each group, how many links each stands for, and how many pairs
        each group has. Groups with many links give each distinct pair once."""
        from_a, from_b = np.append(0, to_a[:-1]), np.append(0, to_b[:-1])
        wide, links = to_b - from_b, (to_a - from_a) * (to_b - from_b)
        small = np.where(links > MANY_LINKS, 0, links)
        group = np.repeat(np.arange(len(links)), small)
        k = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
        pairs = a[from_a[group] + k // wide[group]].astype(np.int64) << ID_BITS | b[from_b[group] + k % wide[group]]
        if len(group) == links.sum():
            return pairs, np.ones(len(pairs), dtype=np.int64), links
        parts = np.split(pairs, np.cumsum(small)[:-1])
        times = [np.ones(len(x), dtype=np.int64) for x in parts]
        for g in np.flatnonzero(links > MANY_LINKS):
            (x, n), (y, m) = (np.unique(ids[i:j], return_counts=True) for ids, i, j in ((a, from_a[g], to_a[g]), (b, from_b[g], to_b[g])))
            parts[g], times[g] = (x[:, None].astype(np.int64) << ID_BITS | y).ravel(), (n[:, None] * m).ravel()
        return np.concatenate(parts), np.concatenate(times), np.array([len(x) for x in parts])

    def _align(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> None:
        """Align new windows, given their ids in a row and where each window ends there."""
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = (np.searchsorted(ends, shared) + 1 for ends in (ends_a, ends_b))
        size_a, size_b = np.diff(group_a, prepend=0), np.diff(group_b, prepend=0)
        code_a, code_b = a * 2, (b + len(self.a.tokens)) * 2
        code_a[group_a - 1] += 1
        code_b[group_b - 1] += 1
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.repeat(group_b - size_b, size_a)] = code_a
        codes[np.arange(len(b)) + np.repeat(group_a, size_b)] = code_b
        names = list(map(self.names.__getitem__, codes.tolist()))
        ends = [0, *(to_a + to_b).tolist()]
        self.groups.extend(["".join(names[i:j])[:-1] for i, j in zip(ends, ends[1:])])
        pairs, times, stored = self._pairs(a, b, group_a, group_b)
        self.pairs.frombytes(pairs.tobytes())
        self.times.frombytes(times.tobytes())
        last = np.append(0, np.searchsorted(group_a, to_a, side="right"))
        sums = (np.append(0, np.cumsum(x))[last] for x in (np.ones_like(stored), size_a * size_b, stored))
        self.counts.frombytes(np.stack([np.diff(x) for x in sums], axis=1).astype(np.int64).tobytes())

    def _windows(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """The number of each window's alignment. A window is looked up by its ids: those of
        the first side, then those of the second, moved behind the first vocabulary."""
        to_a, to_b = np.append(cut_a, len(a)), np.append(cut_b, len(b))
        both = np.empty(len(a) + len(b), dtype=np.int32)
        both[np.arange(len(a)) + np.repeat(cut_b, np.diff(to_a))] = a
        both[np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))] = b + len(self.a.tokens)
        ids, at = both.tobytes(), ((to_a + to_b) * 4).tolist()
        keys = [ids[i:j] for i, j in zip(at, at[1:])]
        found = list(map(self.known.get, keys))
        new: dict[bytes, int] = {}
        for w, x in enumerate(found):
            if x is None:
                new.setdefault(keys[w], w)
        if new:
            first = len(self.groups)
            both, split = np.frombuffer(b"".join(new), dtype=np.int32), len(self.a.tokens)
            side = both >= split
            at = np.array(list(new.values()))
            self._align(both[~side], both[side] - split, np.cumsum(to_a[at + 1] - to_a[at]), np.cumsum(to_b[at + 1] - to_b[at]))
            here = dict(zip(new, range(first, len(self.groups))))
            found = [here[keys[w]] if x is None else x for w, x in enumerate(found)]
            self.known.update((key, n) for key, n in here.items() if len(key) <= LONG_WINDOW * 4)
        return np.array(found)

    def align(self, ids_a: list[list[int]], ids_b: list[list[int]]) -> tuple[np.ndarray, list[str], list[tuple[np.ndarray, np.ndarray]]]:
        """Of texts that both tokenizers cover, none of them empty: the numbers of groups and
        links (rows: texts), the groups as text, and the distinct linked pairs with how often
        each is linked."""
        if len(self.groups) > KNOWN_WINDOWS:
            self.forget()
        a, b = (np.fromiter(chain.from_iterable(x), dtype=np.int32) for x in (ids_a, ids_b))
        starts_a, starts_b = (np.cumsum(v.sizes[x]) - v.sizes[x] for v, x in ((self.a, a), (self.b, b)))
        cuts = np.intersect1d(starts_a[self.a.spaced[a]], starts_b[self.b.spaced[b]], assume_unique=True)
        cut_a, cut_b = np.searchsorted(starts_a, cuts), np.searchsorted(starts_b, cuts)
        windows = self._windows(a, b, cut_a, cut_b)
        ends = np.searchsorted(cut_a, np.cumsum([0, *map(len, ids_a)]))
        texts = list(map(self.groups.__getitem__, windows.tolist()))
        groups = [";".join(texts[i:j]) for i, j in zip(ends, ends[1:])]
        counts = np.array(self.counts).reshape(-1, 3)
        used = counts[windows]
        totals = np.add.reduceat(used[:, :2], ends[:-1], axis=0)

        first = (np.cumsum(counts[:, 2]) - counts[:, 2])[windows]
        at = np.repeat(first - np.cumsum(used[:, 2]) + used[:, 2], used[:, 2]) + np.arange(used[:, 2].sum())
        text = np.repeat(np.repeat(np.arange(len(ids_a)), np.diff(ends)), used[:, 2])
        held = text << 2 * ID_BITS | np.array(self.pairs)[at]
        found, times = np.unique(held, return_counts=True)
        each = np.array(self.times)[at]
        more = np.flatnonzero(each > 1)
        np.add.at(times, np.searchsorted(found, held[more]), each[more] - 1)
        split = np.searchsorted(found >> 2 * ID_BITS, np.arange(1, len(ids_a)))
        return totals, groups, list(zip(np.split(found & (1 << 2 * ID_BITS) - 1, split), np.split(times, split)))


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(ByteLevelTokenizer(path_a), PieceTokenizer(path_b))


def _align_rows(path_a: str, path_b: str, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column(1)):
                texts = [text or "" for text in batch.column(1)[first:end].to_pylist()]
                ids = list(zip(aligner.a.encode(texts), aligner.b.encode(texts)))
                whole = [(" " + text).encode() for text in texts]
                covered = [k for k, (a, b) in enumerate(ids) if texts[k] and aligner.a.text(a) == whole[k] == aligner.b.text(b)]
                totals, groups, linked = aligner.align(*zip(*(ids[k] for k in covered))) if covered else ((), (), ())
                rows = [(block, i, 0, 0, 0, 0, "", (), ()) for i in batch.column(0)[first:end].to_pylist()]
                for k, (n_groups, n_links), text, (pairs, times) in zip(covered, totals, groups, linked):
                    if held and held + len(pairs) > BLOCK_PAIRS:
                        block, held = block + 1, 0
                    held += len(pairs)
                    text = hashlib.sha256(text.encode()).hexdigest() if digest else text
                    rows[k] = (block, rows[k][1], *map(len, ids[k]), n_groups, n_links, text, pairs, times)
                *plain, pairs, times = zip(*rows)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in pairs])]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int64))) for x in (pairs, times)]
                columns = [pa.array(x, pa.string() if k == 6 else pa.int64()) for k, x in enumerate(plain)]
                yield pa.RecordBatch.from_arrays([*columns, *lists], names=["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return run


def _sum_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a block with the sums over their links."""
    order = np.argsort(counts["pair"].to_numpy())
    pairs, docs, best = (counts[c].to_numpy()[order] for c in ("pair", "docs", "best"))
    documents = documents.combine_chunks()
    lists = documents["pairs"].combine_chunks() if documents.num_rows else None
    n_best, total = [], []
    if lists is not None:
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        times = documents["times"].combine_chunks().flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        for out, worth in ((n_best, best[at] * times), (total, docs[at] * times)):
            out.extend(np.diff(np.concatenate([[0], np.cumsum(worth)])[ends]).tolist())
    columns = [*(documents[c] for c in ("id", "n_a", "n_b", "n_groups", "n_links")), pa.array(n_best, pa.int64()), pa.array(total, pa.int64()), documents["groups"]]
    return pa.table(columns, names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of each group in order. With ``digest`` it is
    the SHA-256 of that text instead. A link joins one token of either side within a group.
    ``count_sum`` adds, over the links, how many documents link the same two ids; ``n_best``
    counts the links whose pair no other pair of the same first id exceeds. Both tokenizer files
    must be readable on every worker.

    Null and empty texts, and texts that either tokenizer changes, have no tokens, zeros and an
    empty ``groups``. Repeated rows and rows with a null id count as documents of their own.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = materialize(rows.mapInArrow(_align_rows(byte_level_path, piece_path, digest), _ALIGNED), "aligned-tokens")
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "linked-pairs")
    first = lambda pair: F.shiftright(pair, ID_BITS)
    highest = counts.groupBy(first(F.col("pair")).alias("a")).agg(F.max("docs").alias("highest"))
    ranked = counts.withColumn("a", first(F.col("pair"))).join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    wanted = aligned.select(F.col("block").alias("of_block"), F.explode("pairs").alias("pair")).distinct().join(ranked, "pair")
    return aligned.groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(_sum_counts, _RESULT)
