"""Collocations: phrases of two or three words that keep company more than their parts would.

Words are counted first and ranked by frequency, then pairs, then triples. A phrase is counted only
if its parts are frequent themselves. Tasks count pairs of ranks in tiles: where the most frequent
words meet, a tile is a dense array addressed by the two ranks; elsewhere the few pairs are sorted
and counted. Frequent pairs are ranked in turn, and a triple is a pair's rank beside a word's. The
shuffle then adds up counts, not occurrences.

Ranks are given to a bounded number of words and pairs, which every task holds. Frequent ones
beyond it are told by a bit map of fixed size, and phrases with such words are counted as text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curdle.llm.tables import MAP_SIZE, bit_map, in_map, looked_up, stored
from curdle.llm.vocabulary import slices, strings
from curdle.sources.tables import read_table

#: Least number of times that a phrase occurs.
LEAST_COUNT = 10
#: Share of a phrase's occurrences, in percent, that lie in one longer phrase and make it redundant.
WITHIN_LONGER = 50
#: Phrases reported for each language.
TOP = 2000
#: Most words and most pairs with a rank: a task holds some 30 MB of each.
RANKED_WORDS, RANKED_PAIRS = 1 << 18, 1 << 20
#: Ranks on each side of a tile, as a power of two.
TILE_BITS = 10
#: Occurrences, and distinct words, that a task counts before it sends the counts on.
HELD, HELD_WORDS = 4_000_000, 300_000

_WORD_BITS = 18
_MARK = b"\xff"  # occurs in no text
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _MARK * 10)
_COUNTS = "lang string, code long, phrase string, n long"


def words_of(texts: list[str]) -> list[bytes]:
    """Words of the texts, letters A to Z in lower case, with a mark wherever a piece ends."""
    joined = "\n".join(texts).encode().lower().translate(_PIECES)  # on bytes both know ASCII alone
    return joined.replace(_MARK, b" \xff ").split()


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs."""
    side = 1 << TILE_BITS
    codes = left.astype(np.int64) << 32 | right
    dense = (left < side) & (right < side)  # the most frequent of both
    parts = []
    while dense.sum() * 8 >= side * side:
        # Its ranks count from the tile's first ones.
        row, column = int(left[dense].min()) >> TILE_BITS, int(right[dense].min()) >> TILE_BITS
        cells = (left[dense] - (row << TILE_BITS)).astype(np.int64) << TILE_BITS | right[dense] - (column << TILE_BITS)
        counts = np.bincount(cells, minlength=side * side)
        at = np.flatnonzero(counts)
        parts.append((((at >> TILE_BITS) + (row << TILE_BITS)) << 32 | (at & side - 1) + (column << TILE_BITS), counts[at]))
        left, right, codes = left[~dense], right[~dense], codes[~dense]
        tiles = (left >> TILE_BITS).astype(np.int64) << 32 | right >> TILE_BITS
        found, sizes = np.unique(tiles, return_counts=True)
        dense = tiles == found[sizes.argmax()] if len(found) else np.zeros(0, bool)
    parts.append(np.unique(codes, return_counts=True))
    codes, counts = (np.concatenate(column) for column in zip(*parts))
    return codes >> 32, codes & 0xFFFFFFFF, counts


@dataclass
class Ranks:
    """What tasks know of the frequent words and pairs."""

    words: list[bytes]
    pairs: np.ndarray | None = None  # codes in order of rank
    rest: np.ndarray | None = None  # bit map of frequent words and pairs without a rank

    def __post_init__(self) -> None:
        self.rank_of_word = dict(zip(self.words, range(len(self.words))))
        if self.pairs is not None:
            self.order = np.argsort(self.pairs).astype(np.int32)
            self.sorted_pairs = self.pairs[self.order]

    def __reduce__(self):
        return Ranks, (self.words, self.pairs, self.rest)

    def text_in_rest(self, phrase: bytes) -> bool:
        digest = xxhash.xxh64_intdigest(phrase, 42)
        place = (digest - (digest >> 63 << 64)) % MAP_SIZE
        return bool(int(self.rest[place >> 6]) >> (place & 63) & 1)

    def word_ranks(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word; -1 for marks and rare words, -2 for frequent words without a rank."""
        ranks = np.fromiter(map(self.rank_of_word.get, words, repeat(-1)), np.int32, len(words))
        if self.rest is not None:
            for at in np.flatnonzero(ranks == -1).tolist():
                if words[at] != _MARK and self.text_in_rest(words[at]):
                    ranks[at] = -2
        return ranks

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ranked words, or -1 and -2 as for words."""
        codes = left.astype(np.int64) << _WORD_BITS | right
        ranks = np.full(len(codes), -1, np.int32)
        both = (left >= 0) & (right >= 0)
        if len(self.sorted_pairs):
            at = np.minimum(np.searchsorted(self.sorted_pairs, codes), len(self.sorted_pairs) - 1)
            known = both & (self.sorted_pairs[at] == codes)
            ranks[known] = self.order[at[known]]
        if self.rest is not None:
            open_ = np.flatnonzero(both & (ranks == -1))
            ranks[open_[in_map(self.rest, codes[open_] % MAP_SIZE)]] = -2
        return ranks


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts in runs of bounded length, each of one language."""
    for batch in batches:
        languages, done = batch["lang"].to_pylist(), 0
        for texts in slices(strings(batch["text"])):
            groups: dict[str, list[str]] = defaultdict(list)
            for lang, text in zip(languages[done:], texts):
                groups[lang].append(text)
            done += len(texts)
            yield from groups.items()


def _text_counts(lang: str, counts: Counter[bytes]) -> pa.RecordBatch:
    phrases = pa.array(list(counts), pa.binary()).cast(pa.string())
    columns = [pa.array([lang] * len(counts), pa.string()), pa.nulls(len(counts), pa.int64()), phrases, pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "code", "phrase", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter[bytes]] = defaultdict(Counter)
    for lang, texts in _by_language(batches):
        held[lang].update(words_of(texts))
        if sum(map(len, held.values())) >= HELD_WORDS:
            for one, counts in held.items():
                del counts[_MARK]
                yield _text_counts(one, counts)
            held.clear()
    for one, counts in held.items():
        del counts[_MARK]
        yield _text_counts(one, counts)


def _count_phrases(ranks_of_all, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counter of phrases of two or three words whose parts are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks: Ranks = ranks_of_all.value
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        total = 0

        def coded(lang: str, codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.nulls(len(codes), pa.string()), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "code", "phrase", "n"])

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                left, right, counts = tile_counts(*(np.concatenate(column) for column in zip(*parts)))
                if length == 3:
                    left = ranks.pairs[left]
                yield coded(lang, left << _WORD_BITS | right, counts)
            held.clear()

        for lang, texts in _by_language(batches):
            words = words_of(texts)
            word = ranks.word_ranks(words)
            if len(words) < length:
                continue
            last = word[length - 1 :]
            if length == 2:
                first, sound = word[:-1], (word[:-1] >= 0) & (last >= 0)
            else:
                pair = ranks.pair_ranks(word[:-1], word[1:])
                first, sound = pair[:-1], (pair[:-1] >= 0) & (pair[1:] != -1)
                bare = np.flatnonzero((first == -2) & (pair[1:] != -1))  # frequent pairs without a rank
                if len(bare):
                    codes = (word[bare].astype(np.int64) << _WORD_BITS | word[bare + 1]) << _WORD_BITS | word[bare + 2]
                    yield coded(lang, *np.unique(codes, return_counts=True))
            held[lang].append((first[sound], last[sound]))
            total += int(sound.sum())
            if ranks.rest is not None:
                windows = np.lib.stride_tricks.sliding_window_view(word, length)
                texts_found: Counter[bytes] = Counter()
                for at in np.flatnonzero((windows != -1).all(1) & (windows == -2).any(1)).tolist():
                    if length == 2 or all(
                        pair[i] != -1 if min(word[i], word[i + 1]) >= 0 else ranks.text_in_rest(b" ".join(words[i : i + 2]))
                        for i in (at, at + 1)
                    ):
                        texts_found[b" ".join(words[at : at + length])] += 1
                if texts_found:
                    yield _text_counts(lang, texts_found)
            if total >= HELD:
                yield from counted()
                total = 0
        yield from counted()

    return run


def _most_frequent(units: DataFrame, most: int) -> Column:
    """Condition on ``total`` that holds for at most ``most`` rows, the most frequent ones."""
    step = F.floor(F.log2("total") * 16)
    rows = units.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("total").alias("least")).collect()
    least, room = None, most
    for row in sorted(rows, key=lambda row: -row.step):  # some hundred steps at most
        if row.n > room:
            break
        least, room = row.least, room - row.n
    return F.lit(False) if least is None else F.col("total") >= least


def _text_places(units: DataFrame) -> DataFrame:
    return units.select(F.pmod(F.xxhash64("phrase"), F.lit(MAP_SIZE)).alias("place"))


def _summed(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("lang", "code", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _spelled(counts: DataFrame, ranks_of_all, length: int) -> DataFrame:
    """``lang, phrase, n`` of counted phrases, codes spelled out."""

    @F.arrow_udf("string")
    def spell(codes: pa.Array) -> pa.Array:
        words = ranks_of_all.value.words
        shifts = [_WORD_BITS * i for i in reversed(range(length))]
        mask = (1 << _WORD_BITS) - 1
        phrases = (None if code is None else b" ".join(words[code >> shift & mask] for shift in shifts) for code in codes.to_pylist())
        return pa.array(phrases, pa.binary()).cast(pa.string())

    return counts.select("lang", F.coalesce("phrase", spell("code")).alias("phrase"), "n")


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, length, n`` of all frequent phrases of one to three words, and the number of
    words of each ``lang``."""
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    every = stored(texts.mapInArrow(_count_words, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word_counts")
    words = every.where(F.col("n") >= least)
    totals = stored(words.groupBy("phrase").agg(F.sum("n").alias("total")), "word_totals")
    ranked = _most_frequent(totals, RANKED_WORDS)
    rest = _text_places(totals.where(~ranked))
    listed = totals.where(ranked).toArrow()
    order = np.lexsort((np.arange(listed.num_rows), -listed["total"].to_numpy()))
    ranks = Ranks([word.encode() for word in listed["phrase"].take(pa.array(order)).to_pylist()], rest=bit_map(rest))

    shared = context.broadcast(ranks)
    pairs = stored(_summed(texts.mapInArrow(_count_phrases(shared, 2), _COUNTS), least), "pair_counts")
    codes = stored(pairs.where("code is not null").groupBy("code").agg(F.sum("n").alias("total")), "pair_totals")
    ranked = _most_frequent(codes, RANKED_PAIRS)
    places = codes.where(~ranked).select((F.col("code") % MAP_SIZE).alias("place"))
    rest_pairs = bit_map(places.unionByName(_text_places(pairs.where("code is null"))))
    if rest_pairs is not None:
        ranks.rest = rest_pairs if ranks.rest is None else ranks.rest | rest_pairs
    listed = codes.where(ranked).toArrow()
    order = np.lexsort((listed["code"].to_numpy(), -listed["total"].to_numpy()))

    shared_pairs = context.broadcast(Ranks(ranks.words, listed["code"].to_numpy()[order], ranks.rest))
    triples = stored(_summed(texts.mapInArrow(_count_phrases(shared_pairs, 3), _COUNTS), least), "triple_counts")
    phrases = words.select("lang", "phrase", F.lit(1).alias("length"), "n")
    for length, counts in ((2, pairs), (3, triples)):
        phrases = phrases.unionByName(_spelled(counts, shared, length).withColumn("length", F.lit(length)))
    return stored(phrases, "phrases"), every.groupBy("lang").agg(F.sum("n").alias("n"))


def scored(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, length, a, l, r, score`` of the phrases of two or three words.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times. Its score
    is a million times a * a / (l * r), rounded down, at the cut where that is least; the first of
    equal ones. Sums are exact decimals.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    cuts = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), cut.alias("cut"))
    parts = cuts.select(
        "*",
        F.struct("lang", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("part")).alias("left"),
        F.struct("lang", F.array_join(F.slice(words, F.col("cut") + 1, F.col("length") - F.col("cut")), " ").alias("part")).alias("right"),
    )
    known = phrases.where("length < 3").select(F.struct("lang", F.col("phrase").alias("part")).alias("key"), F.col("n").cast("decimal(19, 0)").alias("n"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = looked_up(parts, known.select(F.col("key").alias(side), F.col("n").alias(name)), side, spread_by="phrase")
    million = F.lit(1_000_000).cast("decimal(7, 0)")
    parts = parts.withColumn("top", million * F.col("a").cast("decimal(15, 0)") * F.col("a").cast("decimal(15, 0)"))
    parts = parts.withColumn("score", F.expr("top div (l * r)"))
    least = F.min(F.struct("score", "cut", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"))).alias("least")
    return parts.groupBy("lang", "phrase", "length", "a").agg(least).select("lang", "phrase", "length", "a", "least.l", "least.r", "least.score")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, within_longer: int = WITHIN_LONGER, top: int = TOP) -> DataFrame:
    """The best-scored phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Pieces end at punctuation and line ends, words at spaces and tabs. A pair of which at least
    ``within_longer`` percent lie in one frequent triple is left to that. A null language counts as
    ``und``, a null text as empty; repeated rows count each. Without frequent phrases there are no rows.
    """
    phrases, sizes = frequent_phrases(documents, least)
    words = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.array_join(F.slice(words, start, 2), " ") for start in (1, 2)]))
    longer = phrases.where("length = 3").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    found = scored(phrases).join(longer, ["lang", "phrase"], "left")
    found = found.where(F.col("longer").isNull() | (F.col("length") > 2) | (100 * F.col("longer") < within_longer * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
