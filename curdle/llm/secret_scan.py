"""Secrets in documents: known forms, and strings that pass a battery of randomness tests.

A string that mixes digits and letters is read in the smallest encoding that holds it. If it is a
key, its characters are drawn evenly from that alphabet and in no order: the battery tests the
even use by chi-squared, the order by runs above and below the alphabet's middle, and by the
correlation of neighbours. Random strings spread their p-values evenly over 0 to 1, others crowd
near 0, so for each encoding and length the even part of all p-values in the corpus shows how many
strings above a cut are not random. The cut keeps that share, the false discoveries, low; short
strings, on which the tests say little, get a stricter one. Where too few strings are left to tell
their share, the cut is the p-value that hardly any random string falls below.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.tables import stored
from curdle.sources.tables import read_table

#: Known forms in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Bytes as x in a hexadecimal run and as a blank elsewhere: a text is searched only if it has one.
_HEX_BYTES = bytes(120 if byte in b"0123456789abcdef" else 32 for byte in range(256))
_VALUE_LENGTH = 12

#: Strings that are tested: long enough for the tests to tell, with a digit and a letter.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: What may separate a key from the rest of a path, an address or a name.
_PART = re.compile(r"[A-Za-z0-9+]{20,}")
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_INDEX = {name: {letter: i for i, letter in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
#: Accepted share of strings above a cut that are not random.
FALSE_DISCOVERIES = 0.05
#: Bins of the p-values, and fewest strings above a cut that tell the share of false discoveries.
BINS, LEAST_STRINGS = 20, 40
#: Cut for kinds with fewer strings: some 2% of random strings are below, nearly all names and paths.
RARE_CUT = 0.01


def encoding_of(value: str) -> str | None:
    """Smallest encoding that holds the string; none without both a digit and a letter."""
    letters = set(value)
    if letters.isdisjoint(_DIGITS) or letters.isdisjoint(_LOWER + _UPPER):
        return None
    return next((name for name, index in _INDEX.items() if letters <= index.keys()), None)


def randomness(value: str, encoding: str) -> float:
    """p-value of the battery: the least of three, allowing for having chosen it."""
    index = _INDEX[encoding]
    codes, size, n = [index[letter] for letter in value], len(index), len(value)
    counts = defaultdict(int)
    for code in codes:
        counts[code] += 1
    squares = sum(count * count for count in counts.values()) * size / n - n
    uneven = (squares - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    high = [2 * code >= size for code in codes]
    above = sum(high)
    expected = 2 * above * (n - above) / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in pairwise(high))
    middle, deviation = (size - 1) / 2, (size * size - 1) / 12
    serial = sum((a - middle) * (b - middle) for a, b in pairwise(codes)) / deviation / math.sqrt(n - 1)
    tails = math.erfc(uneven / math.sqrt(2)) / 2, math.erfc(abs(runs - expected) / spread / math.sqrt(2)), math.erfc(abs(serial) / math.sqrt(2))
    return min(1.0, 3 * min(tails))


def has_digit(text: str) -> bool:
    """Whether 0 to 9 occur; far quicker than an expression, and most texts have none."""
    return any(digit in text for digit in _DIGITS)


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all secrets of a known form, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= _VALUE_LENGTH]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if b"x" * 16 in text.encode().translate(_HEX_BYTES):
        found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def random_candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, float, bool]]:
    """Tested strings: start, end, encoding and length, p-value, and whether they are of a known form.

    A string with separators is tested whole, since they may belong to the key, and so are its parts."""
    found = []
    for m in _CANDIDATE.finditer(text) if has_digit(text) else ():
        parts = [one.span() for one in _PART.finditer(text, *m.span()) if one.span() != m.span()]
        for start, end in (m.span(), *parts):
            if encoding := encoding_of(text[start:end]):
                covered = any(a < end and start < b for a, b, _ in known)
                p = randomness(text[start:end], encoding)
                found.append((start, end, f"{encoding}:{(end - start).bit_length()}", p, covered))
    return found


def random_spans(tested: list[tuple[int, int, str, float, bool]], cuts: dict[str, float]) -> list[tuple[int, int]]:
    """Tested strings of no known form that reach their cut, parts of another such string left out."""
    found: list[tuple[int, int]] = []
    for start, end, stratum, p, covered in tested:  # a string comes before its parts
        if not covered and p >= cuts.get(stratum, RARE_CUT) and not (found and start < found[-1][1]):
            found.append((start, end))
    return found


_SPANS = "array<struct<start: int, end: int, kind: string>>"
_CANDIDATES = "array<struct<start: int, end: int, stratum: string, p: double, covered: boolean>>"


def struct_lists(rows: list[list[tuple]], names: list[str], types: list[pa.DataType]) -> pa.Array:
    """For each text its list of tuples, as an array of lists of structs."""
    flat = list(zip(*(row for of_text in rows for row in of_text))) or [()] * len(names)
    offsets = [0]
    for of_text in rows:
        offsets.append(offsets[-1] + len(of_text))
    columns = [pa.array(column, kind) for column, kind in zip(flat, types)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names))


def scan(text: Column | str) -> Column:
    """Known secrets and tested strings of a text column, as struct<known, tested>; places are in
    characters. Null counts as empty."""

    @F.arrow_udf(f"struct<known: {_SPANS}, tested: {_CANDIDATES}>")
    def find(texts: pa.Array) -> pa.Array:
        known, tested = [], []
        for value in texts:
            value = value.as_py() or ""
            known.append(known_secrets(value))
            tested.append(random_candidates(value, known[-1]))
        place = [pa.int32(), pa.int32()]
        return pa.StructArray.from_arrays(
            [
                struct_lists(known, ["start", "end", "kind"], [*place, pa.string()]),
                struct_lists(tested, ["start", "end", "stratum", "p", "covered"], [*place, pa.string(), pa.float64(), pa.bool_()]),
            ],
            ["known", "tested"],
        )

    return find(text)


def randomness_cuts(scanned: DataFrame) -> dict[str, float]:
    """Least p-value of a secret for each encoding and length of the tested strings.

    A cut rises while the strings above it show too many false discoveries, and no further than
    there are enough strings to show them: a key is found however rare its kind is.
    """
    tested = scanned.select(F.explode("found.tested").alias("one")).select("one.*")
    place = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    counts: dict[str, list[int]] = defaultdict(lambda: [0] * BINS)
    for row in tested.groupBy("stratum", place.alias("bin")).count().collect():
        counts[row.stratum][row.bin] = row["count"]
    cuts = {}
    for stratum, bins in counts.items():
        even = sum(bins[BINS // 2 :]) / (BINS - BINS // 2)
        for first in range(BINS):
            above = sum(bins[first:])
            if above < LEAST_STRINGS:
                cuts[stratum] = max(first / BINS, RARE_CUT)
                break
            if above - even * (BINS - first) <= FALSE_DISCOVERIES * above:
                cuts[stratum] = max(first / BINS, 1e-3)
                break
    return cuts


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each document: ``doc_id``, ``known`` and ``spans`` (known and random ones), arrays
    of struct<start, order, end, kind> by start and kind. A row for each row of ``doc_id, text``."""
    scanned = stored(documents.select("doc_id", scan("text").alias("found")), "secrets")
    cuts = randomness_cuts(scanned)

    @F.arrow_udf(_SPANS)
    def choose(tested: pa.Array) -> pa.Array:
        found = [[(*span, "random") for span in random_spans([tuple(one.values()) for one in row], cuts)] for row in tested.to_pylist()]
        return struct_lists(found, ["start", "end", "kind"], [pa.int32(), pa.int32(), pa.string()])

    def listed(span: Column, kind: Column) -> Column:
        order = F.array_position(F.lit(list(KINDS)), kind).cast("int")
        return F.struct(span["start"].alias("start"), order.alias("order"), span["end"].alias("end"), kind.alias("kind"))

    known = F.transform("found.known", lambda span: listed(span, span["kind"]))
    chosen = F.transform(choose("found.tested"), lambda span: listed(span, span["kind"]))
    spans = F.array_sort(F.concat(known, chosen))
    return scanned.select("doc_id", known.alias("known"), spans.alias("spans"))


def span_list(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, all places."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("known", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(span_list("known"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def redacted(text: Column | str, cuts: dict[str, float], mark: str = "[SECRET]") -> Column:
    """A text column with each secret replaced by a mark, overlapping ones by one; null stays null."""

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        known = known_secrets(value)
        spans = [span[:2] for span in known]
        spans += random_spans(random_candidates(value, known), cuts)
        parts, end = [], 0
        for start, stop in sorted(spans):
            if start >= end:
                parts += [value[end:start], mark]
            end = max(end, stop)
        return "".join([*parts, value[end:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        # A few at a time: as Python objects, texts can take four times their size.
        parts = (texts.slice(start, 200).to_pylist() for start in range(0, len(texts), 200))
        return pa.concat_arrays([pa.array([], pa.string()), *(pa.array(map(clean, part), pa.string()) for part in parts)])

    return redact(text)


def redact_documents(documents: DataFrame) -> DataFrame:
    """The documents with all secrets in ``text`` replaced, other columns kept."""
    cuts = randomness_cuts(documents.select(scan("text").alias("found")))
    return documents.withColumn("text", redacted("text", cuts))
