"""Toxicity of documents by weak supervision.

Labelled documents yield word lists: words and word beginnings that toxic texts use and others do
not. The lists, and a few patterns of angry writing, are voters. A generative model of the votes
estimates how often each voter fires on toxic and on clean texts, and how voters of the same class
move together, which lowers their say. Its posterior labels train a linear classifier over single
terms and patterns, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.language import held_out
from curdle.llm.tables import stored
from curdle.llm.vocabulary import ChunkValues, slices, strings
from curdle.sources.tables import read_table

#: Labelled documents that the model is learned from, at most: those with the least hash of doc_id.
LABELLED_SAMPLE = 20_000
#: How a term has to stand out: toxic documents with it, and times more common there.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20
#: Bytes in each generation of the chunks that a worker remembers, about, when it scores texts and when it
#: counts terms: up to four texts a chunk are kept then.
REMEMBERED, REMEMBERED_TERMS = 12_000_000, 4_000_000
#: Lists into which the terms of each kind are dealt.
LISTS = 3
_KINDS = (0, 4, 5, 6)
_EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
#: Angry writing: runs of exclamation marks, words masked by asterisks, an insult's address.
#: Each with a part that every match holds, which is quicker to look for.
PATTERNS = [
    ("!!", re.compile(r"!!")),
    ("**", re.compile(r"\b\w\*\*")),
    ("re a", re.compile(r"\b[Yy]ou(?:'re| are) an?\b")),
]


def terms_of(chunk: str) -> tuple[str, ...]:
    """A chunk's word without case and marks, and its first 4, 5 and 6 letters, marked by a hyphen."""
    word = _EDGES.sub("", chunk.lower())
    return (word, *(word[:n] + "-" for n in _KINDS[1:] if len(word) >= n)) if word else ()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each term, by batch."""
    known = ChunkValues(lambda chunks: [terms_of(chunk) for chunk in chunks], most=REMEMBERED_TERMS)
    for batch in batches:
        found = Counter(), Counter()
        labels = iter(batch.column(1).to_pylist())
        for part in slices(strings(batch.column(0))):
            for terms in known.of(part):
                found[next(labels)].update({term for of_chunk in terms for term in of_chunk})
        terms = list(found[0].keys() | found[1].keys())
        counts = [pa.array([found[label][term] for term in terms], pa.int64()) for label in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], ["term", "toxic", "clean"])


def label_posteriors(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from its row of 0/1 votes alone.

    Expectation maximisation over two classes. Votes that move together within a class would count
    several times over; each voter's say is divided by the sum of its correlations with the others.
    """
    posterior = np.clip(votes.mean(1) * 2, 0.01, 0.99)
    say = np.ones(votes.shape[1])
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        fires = [(weight @ votes + 0.5) / (weight.sum() + 1) for weight in (posterior, 1 - posterior)]
        expected = posterior[:, None] * fires[0] + (1 - posterior[:, None]) * fires[1]
        rest = votes - expected
        together = rest.T @ rest
        spread = np.sqrt(np.diag(together)) + 1e-9
        say = 1 / np.clip(together / np.outer(spread, spread), 0, 1).sum(1).clip(1)
        gain = votes * np.log(fires[0] / fires[1]) + (1 - votes) * np.log((1 - fires[0]) / (1 - fires[1]))
        odds = np.log(share / (1 - share)) + gain @ say
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(
    features: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 1.0, rounds: int = 12
) -> np.ndarray:
    """Weights of a logistic model of soft labels, the intercept last, by Newton steps.

    Each row stands for ``counts`` equal ones.
    """
    design = np.hstack([features, np.ones((len(features), 1))])
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(rounds):
        fitted = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (counts * (target - fitted)) - penalty * weights
        curve = (design * (counts * (fitted * (1 - fitted) + 1e-6))[:, None]).T @ design + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """Linear classifier over terms and patterns."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.weights = np.zeros(len(terms) + len(PATTERNS) + 1)
        self.weights[-1] = -30

    def features(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """For each text the numbers of the terms and patterns that it holds."""
        number = {term: i for i, term in enumerate(self.terms)}
        if not hasattr(self, "_known"):
            self._known = ChunkValues(
                lambda chunks: [tuple(number[t] for t in terms_of(c) if t in number) for c in chunks], most=REMEMBERED
            )
        for part in slices(texts):
            for text, terms in zip(part, self._known.of(part)):
                held = {i for of_chunk in filter(None, terms) for i in of_chunk}
                found = [i for i, (part, pattern) in enumerate(PATTERNS) if part in text and pattern.search(text)]
                yield sorted(held) + [len(self.terms) + i for i in found]

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        odds = [self.weights[-1] + self.weights[held].sum() for held in self.features(texts)]
        return (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist()

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights}


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from documents (``doc_id, text``) and labels (``doc_id, toxic``), null labels left out.

    Without toxic documents, or terms that tell them, every text scores 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE)  # 12 bytes a row
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "toxicity")
    size = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    counted = labelled.mapInArrow(_count_terms, "term string, toxic long, clean long")
    totals = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.col("toxic") / max(size.get(1, 0), 1) / ((F.col("clean") + 0.5) / max(size.get(0, 0), 1))
    telling = totals.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
    terms = [row.term for row in telling.orderBy(F.desc(F.col("toxic") - F.col("clean")), "term").collect()]
    model = ToxicityModel(terms)
    if not terms:
        return model

    def held(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.features(strings(texts))), pa.list_(pa.int32()))

    # Most texts hold no term at all: equal rows are kept once, with their number.
    rows = labelled.groupBy(F.arrow_udf(held, "array<int>")("text").alias("held")).count().orderBy("held").collect()
    features = np.zeros((len(rows), len(terms) + len(PATTERNS)))
    for i, row in enumerate(rows):
        features[i, row.held] = 1
    counts = np.array([row["count"] for row in rows])
    # Voters: the terms of each kind dealt into lists by rank, and the patterns.
    voters = [[len(terms) + i] for i in range(len(PATTERNS))]
    for kind in _KINDS:
        of_kind = [i for i, term in enumerate(terms) if (len(term) - 1 if term.endswith("-") else 0) == kind]
        voters += [of_kind[i::LISTS] for i in range(LISTS) if of_kind[i::LISTS]]
    votes = np.stack([features[:, voter].max(1) for voter in voters], 1)
    posteriors = label_posteriors(np.repeat(votes, counts, 0))[np.cumsum(counts) - 1]
    model.weights = fit_linear(features, posteriors, counts)
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; toxic from 0.5 on. Null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(strings(texts)), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels outside fold 0 of 5."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(documents, read_table(spark, folder, "labels").where(~held_out(5, 0)))
    scored = documents.select("doc_id", held_out(5, 0).alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, all columns kept."""
    return documents.where(toxicity_score("text", model) < 0.5)
