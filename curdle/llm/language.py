"""Language of documents by rank-order profiles of their most frequent letter sequences.

A language's profile ranks its 300 most frequent sequences of one to three letters. A document gets
the language whose profile its own ranking is least out of place with: each sequence counts the
difference of its two ranks, or 300 if the profile lacks it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curdle.llm.vocabulary import slices
from curdle.sources.tables import read_table

#: Sequences in a profile.
PROFILE_SIZE = 300
#: What a text without letters is labelled.
UNDETERMINED = "und"
#: Parts into which the sequences of a language are dealt before they are ranked.
_RANKING_PARTS = 16
_PART = 250_000
_NO_LETTERS = re.compile(r"[\W\d_]+")


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's letter sequences (21 bits a character) in order, with their counts.

    Case is ignored and everything between words counts as one space, which may begin or end a
    sequence.
    """
    letters = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    found = []
    for start in range(0, len(letters), _PART):  # bounds the memory that a very long text takes
        part = letters[start : start + _PART + 2]
        one = np.frombuffer(part.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inner = one != 32
        two = one[:-1] << np.uint64(21) | one[1:]
        three = two[:-1] << np.uint64(21) | one[2:]
        codes = np.concatenate([one[:_PART][inner[:_PART]], two[:_PART], three[inner[1:-1]]])
        found.append(np.unique(codes, return_counts=True))
    if len(letters) <= 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    if len(found) == 1:
        return found[0]
    codes, at = np.unique(np.concatenate([codes for codes, _ in found]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([counts for _, counts in found])).astype(np.int64)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000))
    for batch in parts:
        by_language = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            by_language[language].append(text)
        for language, texts in by_language.items():
            for part in slices(texts):
                codes, counts = sequence_counts(" ".join(part))
                languages = pa.array([language] * len(codes), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [languages, pa.array(codes.view(np.int64)), pa.array(counts)], ["lang", "sequence", "n"]
                )


class Profiles:
    """Ranked sequences of each language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.codes = np.array(sorted(set().union(*ranked.values())), np.uint64)
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), -1, np.int32)
        for column, language in enumerate(self.languages):
            at = np.searchsorted(self.codes, np.array(ranked[language], np.uint64))
            self.ranks[at, column] = np.arange(len(at))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and how near it is: 1 for the same ranking, 0 for nothing in common."""
        codes, counts = sequence_counts(text or "")
        # Expressions count some numerals among letters, such as fractions.
        if not self.languages or not any(chr(code).isalpha() for code in codes[codes < 1 << 21].tolist()):
            return UNDETERMINED, 0.0
        codes = codes[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.searchsorted(self.codes, codes)
        at[at == len(self.codes)] = 0
        at[self.codes[at] != codes] = len(self.codes)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(codes))[:, None])).sum(0)
        best = int(np.argmin(apart))
        return self.languages[best], 1 - float(apart[best]) / (PROFILE_SIZE * len(codes))

    def reads(self, text: str | None, least_score: float) -> bool:
        """Whether a text has letters and is ``least_score`` near to a language, or cannot be judged
        because half its letters or more are in no profile."""
        if self.predict(text)[1] >= least_score:
            return True
        codes, counts = sequence_counts(text or "")
        letter = codes < 1 << 21
        if not any(chr(code).isalpha() for code in codes[letter].tolist()):
            return False
        unknown = letter & ~np.isin(codes, self.codes)
        return bool(letter.any() and 2 * counts[unknown].sum() >= counts[letter].sum())


def learn_profiles(documents: DataFrame) -> Profiles:
    """Profiles from all rows of ``lang, text`` in which neither is null.

    Counts are summed by Spark; the driver gets at most 16 times a profile's size per language.
    """
    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    counted = labelled.mapInArrow(_count_sequences, "lang string, sequence long, n long")
    totals = counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    part = Window.partitionBy("lang", F.pmod("sequence", F.lit(_RANKING_PARTS))).orderBy(F.desc("n"), "sequence")
    frequent = totals.withColumn("place", F.row_number().over(part)).where(F.col("place") <= PROFILE_SIZE)
    by_language = defaultdict(list)
    for row in frequent.select("lang", "sequence", "n").collect():
        by_language[row.lang].append((-row.n, row.sequence))
    return Profiles({language: [s for _, s in sorted(rows)[:PROFILE_SIZE]] for language, rows in by_language.items()})


def language_of(text: Column | str, profiles: Profiles) -> Column:
    """Language of a text column as struct<lang, score>."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(text.as_py()) for text in texts]
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: one fold of ``folds`` by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those outside fold 1 of 3.

    ``und`` with score 0 where the text is null or has no letter.
    """
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(3, 1))
    profiles = learn_profiles(documents.where(~F.col("held_out")))
    predicted = documents.select("doc_id", "held_out", language_of("text", profiles).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def readable(documents: DataFrame, profiles: Profiles, least_score: float) -> DataFrame:
    """The documents whose text has letters and is at least ``least_score`` near to some profile.

    Texts in a script that no profile holds stay too, as do all with letters if there are no profiles:
    that nobody labelled a language says nothing against its texts. All columns are kept.
    """

    @F.arrow_udf("boolean")
    def reads(texts: pa.Array) -> pa.Array:
        return pa.array([profiles.reads(text.as_py(), least_score) for text in texts], pa.bool_())

    return documents.where(reads("text"))
