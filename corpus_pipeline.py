"""Prepare a training corpus: drop toxic and unreadable documents and near copies, mask secrets,
pack the rest into sequences.

Each stage takes the session, the documents left by the one before and the folder of the stored
tables, and returns the documents it keeps with all their columns; the last returns the packed
pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.language import learn_profiles, readable
from curdle.llm.near_duplicates import one_of_each_group
from curdle.llm.packing import pack_documents
from curdle.llm.secret_scan import redact_documents
from curdle.llm.tables import stored
from curdle.llm.toxicity import learn_toxicity, without_toxic
from curdle.llm.vocabulary import default_tokenizer
from curdle.sources.tables import read_table

#: Least nearness to a language's profile. Prose scores above 0.3 even where languages mix; a text
#: without letters scores 0.
LEAST_LANGUAGE_SCORE = 0.1


#: Rows that Spark hands to a Python worker at once. At its default of 10,000, texts of some thousand
#: characters take tens of megabytes several times over, in the worker and beside the executor's heap.
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Set the session's batch size, which holds when a stage's result is written, unless it is smaller."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, scores below 0.5."""
    _small_batches(spark)
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages or in a script that none of them uses; texts that are
    null or without letters go."""
    _small_batches(spark)
    return readable(docs, learn_profiles(docs), LEAST_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    _small_batches(spark)
    return one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets replaced by a mark; ``n_chars`` follows the new text."""
    _small_batches(spark)
    masked = redact_documents(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    _small_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
