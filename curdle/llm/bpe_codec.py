"""Byte-pair encoding of texts to ids, and decoding of ids to text.

Each word is a short contiguous array: its parts and, between neighbours, the rank of the merge
that joins them. The lowest rank is found by scanning; the boundary there is deleted and the ranks
beside it refreshed, until no merge applies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.token_counts import merge_words
from curdle.llm.vocabulary import NO_MERGE, ChunkValues, Remembered, default_tokenizer, joined_by_owner, load, slices, strings
from curdle.sources.tables import read_table

#: Longest word that is scanned; scanning takes time with the square of the length, so longer
#: ones have all their equal pairs merged together.
SHORT_WORD = 100


def encode_word(parts: list[int], rank_of_pair: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the single-byte ids of one word, lowest rank first, leftmost of equals."""
    ranks = [rank_of_pair.get(a << 32 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
    while ranks:
        lowest = min(ranks)
        if lowest == NO_MERGE:
            break
        at = ranks.index(lowest)
        part = parts[at] = merged[lowest]
        del parts[at + 1], ranks[at]
        if at:
            ranks[at - 1] = rank_of_pair.get(parts[at - 1] << 32 | part, NO_MERGE)
        if at < len(ranks):
            ranks[at] = rank_of_pair.get(part << 32 | parts[at + 1], NO_MERGE)
    return parts


class BpeCodec:
    """Encodes and decodes whole texts with one tokenizer file."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.merged = self.bpe.merged.tolist()
        self.words = Remembered(self._word_ids)
        self.chunks = ChunkValues(self._chunk_ids, self.words)

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        ids, lengths = self.bpe.symbols(words)
        ends = np.cumsum(lengths).tolist()
        for word, start, end in zip(words, [0, *ends], ends):
            if word in self.bpe.special:
                found = [self.bpe.special[word]]
            elif end - start <= SHORT_WORD:
                found = encode_word(ids[start:end].tolist(), self.bpe.rank_of_pair, self.merged)
            else:
                found = merge_words(self.bpe, ids[start:end].copy(), np.array([end - start]))[0]
            yield np.array(found, np.int32).tobytes()

    def _chunk_ids(self, chunks: list[str]) -> list[bytes]:
        words, owners = self.bpe.words(chunks)
        return joined_by_owner(self.words.of(words), owners, len(chunks))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null."""
        return [np.frombuffer(b"".join(ids), np.int32) for part in slices(texts) for ids in self.chunks.of(part)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included: these vocabularies join tokens with a space."""
        return " ".join(map(self.bpe.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def _codec(path: str) -> BpeCodec:
    return BpeCodec(path)


def _ids_array(encoded: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
    values = np.concatenate(encoded) if encoded else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def bpe_encode(text: Column | str, tokenizer: str) -> Column:
    """Ids of a text column, as array<int>; an empty array for null."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _ids_array(_codec(tokenizer).encode(strings(texts)))

    return encode(text)


def bpe_decode(ids: Column | str, tokenizer: str) -> Column:
    """Text of a column of ids; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(tokenizer)
        texts = (None if ids is None else codec.decode(np.array(ids, np.int64)) for ids in lists.to_pylist())
        return pa.array(texts, pa.string())

    return decode(ids)


def bpe_round_trip(text: Column | str, tokenizer: str) -> Column:
    """Ids of a text column and the text they decode to, from one pass, as struct<ids, decoded>."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(tokenizer)
        encoded = codec.encode(strings(texts))
        decoded = pa.array(map(codec.decode, encoded), pa.string())
        return pa.StructArray.from_arrays([_ids_array(encoded), decoded], ["ids", "decoded"])

    return both(text)


def document_token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to.

    A null text counts as empty: no ids, and the digests of the empty text.
    """
    coded = read_table(spark, folder, "documents").select(
        "doc_id", bpe_round_trip("text", tokenizer or default_tokenizer()).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
