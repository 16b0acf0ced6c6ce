"""Token counts by merging the pairs of many words at once.

A batch of words lies in one ragged array. Each round finds every word's lowest-ranked pair and
joins all its occurrences in all words together; a word is done when no merge applies. This gives
the same tokens as joining one pair at a time as long as no merge needs the result of a later
one, which holds for every vocabulary trained by byte-pair merging.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.vocabulary import NO_MERGE, ChunkValues, Remembered, WordBpe, default_tokenizer, load, slices, strings
from curdle.sources.tables import read_table

#: Tokens that fit the context the counts are compared with.
CONTEXT_TOKENS = 2048
#: Words merged together, so that the arrays stay in the processor's cache.
WORDS_AT_ONCE = 20_000


def merge_words(bpe: WordBpe, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to words laid end to end; returns the same layout."""
    done_ids: list[np.ndarray] = []
    done_lengths = np.zeros_like(lengths)
    done_words: list[np.ndarray] = []
    word = np.arange(len(lengths))
    ranks = np.full(len(ids), NO_MERGE, np.int32)
    if len(ids) > 1:
        ranks[:-1] = bpe.ranks(ids[:-1], ids[1:])
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    while len(lengths):
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(ranks, starts)
        open_word = lowest != NO_MERGE
        if not open_word.all():
            open_part = np.repeat(open_word, lengths)
            done_ids.append(ids[~open_part])
            done_words.append(word[~open_word])
            done_lengths[word[~open_word]] = lengths[~open_word]
            ids, ranks = ids[open_part], ranks[open_part]
            word, lengths, lowest = word[open_word], lengths[open_word], lowest[open_word]
            starts = np.cumsum(lengths) - lengths
            if not len(lengths):
                break
        hit = ranks == np.repeat(lowest, lengths)
        follows = np.zeros_like(hit)
        follows[1:] = hit[:-1]
        if (hit & follows).any():  # a letter repeated: pairs overlap, every second one is joined
            place = np.arange(len(hit))
            first = np.maximum.accumulate(np.where(hit & ~follows, place, 0))
            hit &= (place - first) % 2 == 0
            follows[1:] = hit[:-1]
        ids[hit] = bpe.merged[ranks[hit]]
        ends = np.zeros_like(hit)
        ends[starts + lengths - 1] = True
        ends[:-1] |= ends[1:] & follows[1:]
        lengths = lengths - np.add.reduceat(hit, starts, dtype=np.int64)
        kept = ~follows
        ids, ranks, hit, ends = ids[kept], ranks[kept], hit[kept], ends[kept]
        stale = hit.copy()
        stale[:-1] |= hit[1:]
        ranks[stale] = NO_MERGE
        stale &= ~ends
        at = np.flatnonzero(stale)
        ranks[at] = bpe.ranks(ids[at], ids[at + 1])
    order = np.concatenate(done_words) if done_words else word
    flat = np.concatenate(done_ids) if done_ids else ids
    # Words were finished in rounds: put them back in the order they came in.
    sizes = done_lengths[order]
    begin = np.zeros(len(order), np.int64)
    begin[order] = np.cumsum(sizes) - sizes
    total = int(done_lengths.sum())
    offset = np.arange(total) - np.repeat(np.cumsum(done_lengths) - done_lengths, done_lengths)
    return flat[np.repeat(begin, done_lengths) + offset], done_lengths


class TokenCounter:
    """Counts tokens of chunks, remembering words already merged."""

    def __init__(self, path: str):
        self.bpe = load(path)
        self.words = Remembered(self._count_words)
        self.chunks = ChunkValues(self._count_chunks, self.words)

    def _count_words(self, words: list[str]) -> Iterator[int]:
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            counts = merge_words(self.bpe, *self.bpe.symbols(part))[1].tolist()
            yield from (1 if word in self.bpe.special else count for word, count in zip(part, counts))

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        words, owners = self.bpe.words(chunks)
        counts = np.array(self.words.of(words), np.int64)
        return np.bincount(np.array(owners, np.int64), counts, len(chunks)).astype(np.int64).tolist()

    def counts(self, texts: Iterable[str | None]) -> list[int]:
        return [sum(values) for part in slices(texts) for values in self.chunks.of(part)]


@lru_cache(maxsize=4)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text column; 0 for null. The file must be readable on every node."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer).counts(strings(texts)), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2048 tokens.

    A null text counts as empty; rows that repeat are counted each.
    """
    documents = read_table(spark, folder, "documents")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer or default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
