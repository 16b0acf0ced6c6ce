"""Quality of documents by a learned decision list.

Every text is measured with Spark expressions. Sequential covering learns rules from labelled
measurements: a rule grows by the threshold that most raises its gain on two thirds of the rows, out
of all that part the rows it still covers, and loses again what does not help on the last third. The
rows of a sound rule are set aside before the next one; after an unsound rule the search goes on with
other first conditions. The rules are plain conditions, evaluated in order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.tables import stored
from curdle.sources.tables import read_table

#: Words in a window that counts as repeated if it occurs twice.
WINDOW_WORDS = 8
#: Fewest words of a document that is kept, and the share of repeated words it may have.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
#: Labelled documents that the rules are learned from, at most: those with the least hash of doc_id.
LABELLED_SAMPLE = 20_000
#: Conditions in a rule, at most.
MOST_CONDITIONS = 3
#: Share of a rule's rows that must be of low quality, on both parts, and fewest such rows.
LEAST_PRECISION, LEAST_COVERED = 0.97, 5
_SPACE = r"[\x20\x09-\x0D]+"

#: Measures that the rules may use, as shares so that they mean the same for every length.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "shout_share": "n_shouts / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "dup_lines": "double(n_dup_lines)",
    "words": "double(n_words)",
}


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> np.ndarray | bool:
        """For a value or an array of values of each measure."""
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure > self.threshold if self.above else measure <= self.threshold


Rule = list[Condition]


def measured(documents: DataFrame) -> DataFrame:
    """Counts over the words, lines and symbols of ``doc_id, text``; all 0 for null."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    counted = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("!+")).cast("long").alias("n_shouts"),
        lines.alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    # Each array is used more than once in the next step, so that Spark computes it once there.
    starts = F.when(F.size("hashes") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("hashes") - WINDOW_WORDS + 1))
    windows = F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW_WORDS)))
    windowed = counted.withColumn("windows", windows).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
    )
    placed = F.array_sort(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("placed", F.when(repeats, placed)).drop("lines", "hashes", "windows")

    def again(one: Column, i: Column) -> Column:
        before, after = F.get("placed", i - 1)["window"], F.get("placed", i + 1)["window"]
        return F.coalesce(before == one["window"], F.lit(False)) | F.coalesce(after == one["window"], F.lit(False))

    places = F.array_sort(F.transform(F.filter("placed", again), lambda one: one["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def cover(state: Column, at: Column) -> Column:
        end = at + WINDOW_WORDS
        return F.struct(end.alias("end"), (state["covered"] + end - F.greatest(state["end"], at)).alias("covered"))

    repeated = F.aggregate(places, start, cover, lambda state: state["covered"])
    return ordered.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long")).drop("placed")


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, barred: set[tuple[str, bool]]) -> Condition | None:
    """The condition with the most gain: low-quality rows still covered, times the rise of their share in bits."""
    best, most = None, 0.0
    for measure, column in values.items():
        order = np.argsort(column)
        ranked = column[order]
        last = np.flatnonzero(ranked[1:] > ranked[:-1])  # last row below each threshold
        below = bad[order].cumsum()[last]
        for above, hits, rows in ((False, below, last + 1), (True, bad.sum() - below, len(column) - last - 1)):
            if not len(last) or (measure, above) in barred:
                continue
            gain = hits * (np.log2(np.maximum(hits, 1) / rows) - np.log2(bad.mean()))
            at = int(gain.argmax())
            if gain[at] > most:
                low, high = ranked[last[at]], ranked[last[at] + 1]
                middle = low + (high - low) / 2
                best, most = Condition(measure, above, float(middle if middle < high else low)), gain[at]
    return best


def learn_rules(rows: list[dict]) -> list[Rule]:
    """Rules that find low-quality rows (``good`` = 0) from their measures."""
    values = {measure: np.array([row[measure] for row in rows], float) for measure in MEASURES}
    bad = np.array([not row["good"] for row in rows], bool)
    grow = np.arange(len(rows)) % 3 > 0
    left = np.ones(len(rows), bool)

    def covered(rule: Rule) -> np.ndarray:
        return np.logical_and.reduce([left, *(condition.holds(values) for condition in rule)])

    def worth(rule: Rule) -> float:
        labels = bad[covered(rule) & ~grow]
        return 2 * labels.mean() - 1 if len(labels) else -1.0

    rules: list[Rule] = []
    barred: set[tuple[str, bool]] = set()  # first conditions of unsound rules
    while (bad & left & grow).any():
        rule: Rule = []
        while len(rule) < MOST_CONDITIONS and not bad[at := covered(rule) & grow].all():
            condition = _best_condition({m: column[at] for m, column in values.items()}, bad[at], set() if rule else barred)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        first = rule[0]
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        found = covered(rule)
        parts = bad[found & grow], bad[found & ~grow]
        enough = parts[0].sum() >= LEAST_COVERED and parts[1].any()
        if enough and all(part.mean() >= LEAST_PRECISION for part in parts):
            rules.append(rule)
            left &= ~found
            barred.clear()
        else:
            barred.add((first.measure, first.above))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a measured document passes the decision list."""
    decision = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        condition = F.lit(True)
        for one in rule:
            condition = condition & one.column()
        decision = decision.when(condition, F.lit(False))
    return decision.otherwise(F.lit(True))


def judge(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents, with rules learned from ``doc_id, quality``.

    Labels that are null or name no document are left out; without labels only the base rules hold.
    """
    sample = labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measures.withColumn("base_failed", failed)
    known = judged.where(~F.col("base_failed")).join(F.broadcast(sample.select("doc_id", "quality")), "doc_id")
    columns = [F.col("quality").cast("int").alias("good"), *(F.expr(m).alias(name) for name, m in MEASURES.items())]
    rows = known.select(F.xxhash64("doc_id").alias("place"), *columns).collect()
    rules = learn_rules([row.asDict() for row in sorted(rows)])  # alike however the rows arrive
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is good enough to keep."""
    measures = stored(measured(read_table(spark, folder, "documents")), "quality")
    return judge(measures, read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
