"""Packing of tokenised documents into training sequences of near-equal length.

A document is cut into pieces; pieces that fill a sequence stand alone. The rest are shared out by
multiway differencing: every piece starts as a partial partition of its own, and the two partitions
with the largest imbalance are merged so that the fullest windows of one meet the emptiest of the
other. If the fullest window ends beyond the capacity, the pieces are shared out again over more
windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.token_counts import WORDS_AT_ONCE, merge_words
from curdle.llm.vocabulary import (
    Remembered,
    array_slices,
    default_tokenizer,
    distinct_chunks,
    joined_by_owner,
    load,
    take_turn,
)
from curdle.sources.tables import read_table

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 4096
#: Id that ends each document.
END_OF_DOCUMENT = 2
#: Pieces shared out together.
PIECES_AT_ONCE = 1000


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece when ``windows`` windows are balanced by multiway differencing."""
    if windows <= 1 or len(sizes) == 0:
        return np.zeros(len(sizes), np.int64)
    # A set of pieces is a node: the pieces themselves come first, each later node joins two.
    left, right = [-1] * len(sizes), [-1] * len(sizes)
    partitions = []
    for piece, size in enumerate(sizes.tolist()):
        partitions.append((-size, piece, np.array([size]), np.array([piece])))
    heapq.heapify(partitions)
    count = len(partitions)
    # Only the windows above a partition's emptiest one are held, fullest first.
    while len(partitions) > 1:
        _, _, loads, nodes = heapq.heappop(partitions)
        _, _, other, others = heapq.heappop(partitions)
        overlap = len(loads) + len(other) - windows
        if overlap > 0:  # the fullest of one meet the emptiest of the other
            a, b = slice(len(loads) - overlap, None), slice(len(other) - overlap, None)
            joined = loads[a] + other[b][::-1]
            made = np.arange(len(left), len(left) + overlap)
            left += nodes[a].tolist()
            right += others[b][::-1].tolist()
            loads = np.concatenate([loads[: a.start], joined, other[: b.start]])
            nodes = np.concatenate([nodes[: a.start], made, others[: b.start]])
        else:
            loads, nodes = np.concatenate([loads, other]), np.concatenate([nodes, others])
        order = np.argsort(-loads, kind="stable")
        loads, nodes = loads[order], nodes[order]
        if len(loads) == windows:
            loads = loads - loads[-1]
        heapq.heappush(partitions, (-int(loads[0]), count, loads, nodes))
        count += 1
    window = np.zeros(len(left), np.int64)
    window[partitions[0][3]] = np.arange(len(partitions[0][3]))
    for node in range(len(left) - 1, len(sizes) - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[: len(sizes)]


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each piece, over the fewest windows that differencing keeps within capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if len(sizes) == 0 or np.bincount(window, sizes).max() <= capacity:
            return window
        windows += max(1, windows // 200)


class IdBuffers:
    """Little-endian ids of whole texts, each with its end mark."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.words = Remembered(self._word_ids)

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            ids, lengths = merge_words(self.bpe, *self.bpe.symbols(part))
            buffer, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
            for word, start, end in zip(part, [0, *ends], ends):
                special = self.bpe.special.get(word)
                yield buffer[start:end] if special is None else np.uint32(special).tobytes()

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        words, owners = self.bpe.words(chunks)
        return joined_by_owner(self.words.of(words), owners, len(chunks))

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids. Equal chunks of a run of texts are worked out once and laid out by number."""
        take_turn(self.words)
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        for part in array_slices(texts):
            chunks, numbers, ends = distinct_chunks(part)
            values = self._chunk_ids(chunks)
            ids = np.frombuffer(b"".join(values), "<u4")
            sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
            starts = (np.cumsum(sizes) - sizes)[numbers]
            lengths = sizes[numbers]
            places = np.cumsum(lengths)
            laid_out = ids[np.repeat(starts - places + lengths, lengths) + np.arange(lengths.sum())]
            start = 0
            for stop in np.append(0, places)[ends].tolist():
                yield laid_out[start:stop].tobytes() + end
                start = stop


@lru_cache(maxsize=4)
def _buffers(path: str) -> IdBuffers:
    return IdBuffers(path)


def token_pieces(text: Column | str, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> Column:
    """A text's ids and end mark, cut every ``capacity`` tokens.

    Gives array<struct<start, length, ids_crc32, doc_tokens>>, with the piece's ids as well if
    ``with_ids``. A null or empty text is one piece that holds the end mark alone.
    """
    fields = "start: long, length: long, ids_crc32: long, doc_tokens: long" + ", ids: array<int>" * with_ids

    @F.arrow_udf(f"array<struct<{fields}>>")
    def cut(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], [], []]
        offsets = [0]
        for ids in _buffers(tokenizer).of(texts):
            view, tokens = memoryview(ids), len(ids) // 4
            for start in range(0, tokens, capacity):
                piece = view[4 * start : 4 * (start + capacity)]
                values = start, len(piece) // 4, zlib.crc32(piece), tokens
                for column, value in zip(columns, values):
                    column.append(value)
                if with_ids:
                    columns[4].append(np.frombuffer(piece, np.int32))
            offsets.append(len(columns[0]))
        arrays = [pa.array(column, pa.int64()) for column in columns[:4]]
        names = ["start", "length", "ids_crc32", "doc_tokens"]
        if with_ids:
            arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
            names.append("ids")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, names))

    return cut(text)


def _place(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    full = sizes >= capacity
    sequence = np.empty(len(sizes), np.int64)
    sequence[full] = np.arange(full.sum())
    sequence[~full] = full.sum() + balance(sizes[~full], capacity)
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
    offset = np.empty(len(sizes), np.int64)
    offset[order] = before - np.repeat(before[first], np.diff(first, append=len(sizes)))
    return sequence, offset, int(sequence.max(initial=-1)) + 1


def share_out(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens (column ``length``).

    Pieces are dealt over tasks by document and balanced a thousand at a time, so a task's memory
    does not depend on how many it gets. The order within a task is fixed, so that a task that
    runs again gives the same sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        held: pa.Table | None = None

        def placed(table: pa.Table) -> list[pa.RecordBatch]:
            nonlocal next_id
            sequence, offset, used = _place(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(sequence + next_id))
            next_id += used
            return table.append_column("offset", pa.array(offset)).combine_chunks().to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows >= 2 * PIECES_AT_ONCE:  # the last share is never a small one
                yield from placed(held.slice(0, PIECES_AT_ONCE))
                held = held.slice(PIECES_AT_ONCE)
        if held is not None and held.num_rows:
            yield from placed(held)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    dealt = pieces.repartition("doc_id", "start").sortWithinPartitions("doc_id", "start", "length", "ids_crc32")
    return dealt.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Pack ``doc_id, text`` rows into training sequences; one row for each piece of a document.

    Every token lies in exactly one piece. Rows that repeat are packed each; an empty table gives
    no pieces. Other columns are not looked at.
    """
    pieces = documents.select("doc_id", F.explode(token_pieces("text", tokenizer, with_ids=with_ids)).alias("piece"))
    return share_out(pieces.select("doc_id", "piece.*"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
