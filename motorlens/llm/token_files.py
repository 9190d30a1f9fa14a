"""Token ids in Parquet: whole texts encoded once, in id order, readable in part.

A file holds ``doc_id``, ``start`` (tokens before the document in its file), ``n_tokens``
and the list ``tokens``. Ids of tokens are dictionary-encoded, positions delta-encoded, row
groups hold a set number of tokens, and page indexes let a reader fetch single documents or
the positions alone. A manifest lists the committed files in order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.llm.shared_files import committed_file
from motorlens.session import materialize, new_run_folder

ROW_GROUP_TOKENS = 1 << 20
KNOWN_PIECES = 800_000  # encoded pieces that a worker remembers

FILE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))])
TABLE_SCHEMA = "doc_id long, start long, n_tokens long, tokens array<int>"


_SPACE_IN_A_ROW = re.compile(r" (?:\s|$)")
_AFTER_WORD = re.compile(r"(?<=[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])[\x00-@\[-`{-\x7f]")


class PieceEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct piece once.

    A text is cut before each space that precedes something other than white space. There
    the tokenizer's own word pattern always starts a new word, so the pieces' ids in a row
    are the text's ids. The same holds between a letter and what is no letter, so a piece
    not seen before is cut there too: a word is encoded once, whatever follows it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.after_space: dict[str, bytes] = {}
        self.after_word: dict[str, bytes] = {}
        self.added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.n_bytes = np.zeros(max([*vocabulary.values(), *self.added]) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character stands for a byte
        for i, content in self.added.items():
            self.n_bytes[i] = len(content.encode())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<i4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word after a space. Many words are encoded as one text, whose ids are
        dealt out by the bytes that they stand for."""
        for at in range(0, len(words), 1024):
            row = [" " + word for word in words[at : at + 1024]]
            ids = self._encode(["".join(row)])[0]
            token_ends = np.cumsum(self.n_bytes[np.frombuffer(ids, dtype="<i4")])
            word_ends = np.cumsum([len(word.encode()) for word in row])
            ends = np.searchsorted(token_ends, word_ends)
            if not np.array_equal(token_ends[ends], word_ends):
                raise ValueError("the tokenizer does not keep the bytes of words apart")
            ends = ((ends + 1) * 4).tolist()
            yield from (ids[a:b] for a, b in zip([0, *ends], ends))

    def _remember(self, pieces: set[str]) -> None:
        line = " ".join(pieces)
        whole = {piece for token in self.added.values() if token in line for piece in pieces if token in piece}
        cuts = {piece: found.start() for piece in pieces if (found := _AFTER_WORD.search(piece)) and piece not in whole}
        words = list({piece[: cuts.get(piece)] for piece in pieces}.difference(self.after_space))
        self.after_space.update(zip(words, self._encode_words(words)))
        rests = list({piece[at:] for piece, at in cuts.items()}.difference(self.after_word))
        self.after_word.update(zip(rests, self._encode(rests)))
        self.after_space.update({piece: self.after_space[piece[:at]] + self.after_word[piece[at:]] for piece, at in cuts.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut = []
        for text in texts:
            pieces = text.split(" ")
            if _SPACE_IN_A_ROW.search(text):  # it belongs to the white space before a word
                whole = [pieces[0]]
                for piece in pieces[1:]:
                    if piece and not piece[0].isspace():
                        whole.append(piece)
                    else:
                        whole[-1] += " " + piece
                pieces = whole
            cut.append(pieces)
        heads = self._encode([pieces[0] for pieces in cut])
        if len(self.after_space) > KNOWN_PIECES:
            self.after_space = dict(islice(self.after_space.items(), KNOWN_PIECES // 2))  # frequent ones came first
            self.after_word.clear()
        known = self.after_space
        self._remember(set().union(*(pieces[1:] for pieces in cut)).difference(known))
        return [head + b"".join(map(known.__getitem__, pieces[1:])) for head, pieces in zip(heads, cut)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _write(folder: str, tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, start, documents = f"tokens-{part:06d}.parquet", 0, 0
        end = np.array([end_id], dtype="<i4").tobytes()
        encoder = _encoder(tokenizer_path)
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        with committed_file(folder, name) as out, pq.ParquetWriter(
            out,
            FILE_SCHEMA,
            compression="zstd",
            use_dictionary=["tokens.list.element"],
            column_encoding={"doc_id": "DELTA_BINARY_PACKED", "start": "DELTA_BINARY_PACKED", "n_tokens": "DELTA_BINARY_PACKED"},
            write_page_index=True,
        ) as writer:
            held: list[tuple[int | None, bytes]] = []
            size = 0

            def flush() -> None:
                nonlocal start, size, held
                counts = np.array([len(ids) // 4 for _, ids in held], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids for _, ids in held), dtype="<i4")))
                table = pa.table([pa.array([i for i, _ in held], pa.int64()), pa.array(start + offsets[:-1]), pa.array(counts), tokens], schema=FILE_SCHEMA)
                writer.write_table(table, row_group_size=len(held))
                start, size, held = start + int(offsets[-1]), 0, []

            while first is not None:
                for at in range(0, first.num_rows, 256):
                    rows = first.slice(at, 256)
                    for i, ids in zip(rows.column(0).to_pylist(), encoder.encode([text or "" for text in rows.column(1).to_pylist()])):
                        held.append((i, ids + end))
                        size += len(ids) // 4 + 1
                        documents += 1
                        if size >= ROW_GROUP_TOKENS:
                            flush()
                first = next(batches, None)
            if held:
                flush()
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([part], pa.int32()), pa.array([documents]), pa.array([start])], names=["file", "part", "documents", "tokens"])

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's token ids plus ``end_id`` to ``folder`` in ascending id order.

    Returns the manifest: file, part, documents, tokens, and the tokens of all files before.
    The tokenizer file must be readable on every worker. Null texts are empty and hold the
    end id alone. Rows with a null id come first; rows that repeat an id stay beside each
    other in text order. An empty table writes no file. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = materialize(rows.mapInArrow(_write(folder, tokenizer_path, end_id), "file string, part int, documents long, tokens long"), "token-manifests")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return written.withColumn("before", F.coalesce(before, F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of a manifest's files, with ``start`` counted over all files. A manifest
    without files, that of an empty table, holds no documents."""
    if manifest.isEmpty():  # no file was written
        return manifest.sparkSession.createDataFrame([], TABLE_SCHEMA)
    stored = manifest.sparkSession.read.schema(TABLE_SCHEMA).option("pathGlobFilter", "tokens-*.parquet").parquet(folder)
    placed = stored.withColumn("file", F.col("_metadata.file_name")).join(manifest.select("file", "before"), "file")
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        ids, at = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the unsigned CRC-32 of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the token files of a run to the shared folder and read them back."""
    folder = new_run_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer_path, folder, end_id), folder)
