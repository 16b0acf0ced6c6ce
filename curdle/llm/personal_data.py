"""Personal data in documents: strict forms, and loose ones chosen among proposals.

The strict forms are e-mail addresses, IP addresses, payment cards with a right check digit and
international telephone numbers. Loose generators propose more: addresses with "at" and "dot" written
out, numbers without a country code, bank accounts. Boosted trees judge every proposal by format and
surroundings. They learn from proposals that show whether they are personal (by check digits, by how
national numbers are written, by a word such as "phone" before them), from international numbers with the
country code left out, and from made-up examples, so that small corpora are judged too. Each generator has
its own cut, calibrated on the proposals of all documents kept from the training.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.boosting import BoostedTrees
from curdle.llm.secret_scan import has_digit, span_list, struct_lists
from curdle.llm.tables import stored
from curdle.sources.tables import read_table

#: Strict forms, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Loose forms; they may overlap each other.
PROPOSALS = {
    "address": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?:\x20?[\[(]\x20?at\x20?[\])]\x20?|@)[\w-]{1,64}(?:(?:\x20?[\[(]\x20?dot\x20?[\])]\x20?|\.)[\w-]{1,64}){1,8}"),
    "number": re.compile(r"(?<![A-Za-z0-9])\+?\(?[0-9][0-9\x20().-]{7,22}[0-9](?![A-Za-z0-9])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "quad": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\x20?[\[(]\x20?(?:dot|\.)\x20?[\])]\x20?[0-9]{1,3}){3}(?![0-9])"),
}
#: What a text with an address holds; most have none, and looking for this is quicker.
_AT = ("@", "at]", "at)", "at ]", "at )")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}(?=[\x20(.-])[\x20.-]*")
_PHONE_WORD = re.compile(r"(?i)\b(?:t[eé]l(?:[eé](?:phone|fono|fon|fax))?|phone|call|mobile?|m[oó]vil|cell|fax|handy|portable|whatsapp|sms)\b[^\n0-9]{0,12}$")
#: Numbers that are written like no telephone number: dates, years, decimals, thousands in groups.
_OTHER_NUMBER = re.compile(
    r"[0-9]{4}([.-])[0-9]{1,2}\1[0-9]{1,2}(?:\x20.*)?|[0-9]{1,2}([.-])[0-9]{1,2}\2[0-9]{4}(?:\x20.*)?"
    r"|(?:(?:1[5-9]|20)[0-9]{2}[\x20-]+)+(?:1[5-9]|20)[0-9]{2}|[0-9]+\.[0-9]+|[1-9][0-9]{0,2}(?:([\x20.])[0-9]{3})(?:\3[0-9]{3})+"
)
#: Numbers with an area code in brackets, a leading 0 and groups, or groups of 3, 3 and 4 digits.
_NATIONAL = re.compile(
    r"\([0-9]{2,5}\)[\x20-]?[0-9]{2,}(?:[\x20.-]?[0-9]{2,})*|0[1-9][0-9]{0,3}(?:[\x20.-][0-9]{2,})+"
    r"|0[0-9]{2,4}(?:[\x20-][0-9]{3,})+|[2-9][0-9]{2}([\x20.-])[2-9][0-9]{2}\1[0-9]{4}"
)
#: Proposals that the trees learn from, at most: those with the least hash of doc_id.
PROPOSAL_SAMPLE = 50_000
#: Share of a generator's proposals above its cut that must be personal.
LEAST_PRECISION = 0.98
#: Made-up proposals to learn from beside the documents': d is any digit, n one from 2 to 9.
EXAMPLES = (
    "call ndd dddd", "phone dddd dddd", "at (ndd) ndd-dddd", "at ndd-ndd-dddd", "at ndd ndd dddd", "at 0nd ddddddd",
    "at 0n dddd dddd", "at 0n dd dd dd dd", "at 0ndd-dddddd", "on 20dd-0n-1d", "on 1d.0n.20dd", "on 20dd-0n-1d 10",
    "some nd ddd ddd", "some n.ddddddddd", "years 20dd 20dd", "number dddddddddddddddddd", "number dddd dddd",
    "number ddddddddd", "number ndd-dd-dddd", "number dd dd dddd", "to jo.doe [at] mail [dot] example",
    "to jo_d(at)example.com", "win [at] home [dot] n", "play (at) n.d", "host 1dd[.]1d[.]nd[.]1dd", "host 10[dot]n[dot]d[dot]1d",
    "host ndd[.]9dd[.]9dd[.]ddd", "pay DEdd dddd dddd dddd dddd dd", "pay GBddWESTdddddddddddddd",
)
#: Fillings of each made-up proposal.
FILLINGS = 24


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every span of a strict form, by kind and then start."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if start < m.start():  # the leftmost start of an address is that of the run before its @
            found.append((start, end := m.end(), "email"))
    if not has_digit(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _features(kind: str, span: str, before: str, after: str, shows: int | None) -> list[float]:
    """Format of a span, what stands beside it, and what ``is_personal`` says of it."""
    digits = sum("0" <= letter <= "9" for letter in span)
    groups = re.findall(r"[0-9]+", span)
    word = before.split()[-1:] or [""]
    return [
        len(span), digits, len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        span.count("."), span.count("-") + span.count(" "), "(" in span, len(set(span)),
        before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'=:/#_", word[0].isalpha(),
        *[kind == name for name in PROPOSALS], shows == 1, shows == 0,
    ]


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the bank account at ``start`` ends by its check digits, words after it left out."""
    while end > start:
        number = text[start:end].replace(" ", "")
        if 15 <= len(number) <= 34 and int("".join(str(int(letter, 36)) for letter in number[4:] + number[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return None


def is_personal(kind: str, span: str, before: str) -> int | None:
    """1 or 0 if a proposal outside the strict forms shows whether it is personal, else None."""
    if kind == "address":
        last = re.split(r"[\x20.\])]+", span)[-1]
        return int(len(last) > 1 and last.isalpha())
    if kind == "account":
        return int(account_end(span, 0, len(span)) is not None)
    if kind == "quad":
        return int(all(int(part) <= 255 for part in re.findall(r"[0-9]+", span)))
    digits = sum(map(str.isdigit, span))
    if not 7 <= digits <= 15 or _OTHER_NUMBER.fullmatch(span):
        return 0
    return 1 if _PHONE_WORD.search(before) or (digits >= 9 and _NATIONAL.fullmatch(span)) else None


def proposals(text: str, strict: list[tuple[int, int, str]]) -> list[tuple[int, int, str, list[float], int | None, bool]]:
    """Start, end, generator and features of proposed spans, whether they are personal (None if they
    do not show it), and whether they may be chosen: strict ones only serve as examples."""
    places = {span[:2]: span[2] for span in strict}
    digits = has_digit(text)
    found = []
    for kind, pattern in PROPOSALS.items():
        if not (any(mark in text for mark in _AT) if kind == "address" else digits):
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            before, after = text[max(0, start - 24) : start], text[end : end + 1]
            if kind == "account":  # its digits may look like a card
                end = account_end(text, start, end) or end
            elif places.get((start, end)) == "phone":
                if code := _COUNTRY_CODE.match(m[0]):
                    span = m[0][code.end() :]
                    shows = is_personal(kind, span, before)
                    found.append((start, end, kind, _features(kind, span, before, after, shows), 1, False))
                continue
            elif any(a < end and start < b for a, b in places):
                continue
            shows = is_personal(kind, text[start:end], before)
            found.append((start, end, kind, _features(kind, text[start:end], before, after, shows), shows, True))
    return found


_SPANS = "array<struct<start: int, end: int, kind: string>>"
_PROPOSED = "array<struct<start: int, end: int, kind: string, features: array<float>, personal: int, free: boolean>>"


def scan(text: Column | str) -> Column:
    """Strict and proposed spans of a text column, in characters; null counts as empty."""

    @F.arrow_udf(f"struct<strict: {_SPANS}, proposed: {_PROPOSED}>")
    def find(texts: pa.Array) -> pa.Array:
        strict, proposed = [], []
        for value in texts:
            value = value.as_py() or ""
            strict.append(strict_spans(value))
            proposed.append(proposals(value, strict[-1]))
        types = [pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float32()), pa.int32(), pa.bool_()]
        names = ["start", "end", "kind", "features", "personal", "free"]
        return pa.StructArray.from_arrays(
            [struct_lists(strict, names[:3], types[:3]), struct_lists(proposed, names, types)], ["strict", "proposed"]
        )

    return find(text)


def made_up() -> list[tuple[str, list[float], int]]:
    """Generator, features and label of made-up proposals; those that show nothing are not personal."""
    rng = np.random.default_rng(0)
    rows = []
    for form in EXAMPLES:
        for i in range(FILLINGS):
            text = re.sub(r"(?<![a-z])[dn]+(?![a-z])", lambda m: "".join(str(rng.integers(2 * (c == "n"), 10)) for c in m[0]), form)
            if form.startswith("pay") and i % 2:  # give every other account its check digits
                head, number = text[4:6], text[8:].replace(" ", "")
                rest = int("".join(str(int(letter, 36)) for letter in number + head + "00")) % 97
                text = f"{text[:6]}{98 - rest:02d}{text[8:]}"
            rows += [(one[2], one[3], one[4] or 0) for one in proposals(f"{text} now", [])]
    return rows


def learn_proposals(scanned: DataFrame) -> tuple[BoostedTrees, dict[str, float]]:
    """Trees that judge proposals, and for each generator the least odds of a personal one."""
    labelled = scanned.select("doc_id", F.explode("found.proposed").alias("one")).where("one.personal is not null")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    sample = labelled.where(~held).orderBy(F.xxhash64("doc_id"), "doc_id", "one.start", "one.kind").limit(PROPOSAL_SAMPLE)
    examples = made_up()
    rows = [(row.features, row.personal) for row in sample.select("one.features", "one.personal").collect()]
    rows += [(features, label) for _, features, label in examples[::2]]
    trees = BoostedTrees().fit(np.array([row[0] for row in rows], float), np.array([row[1] for row in rows], float))

    @F.arrow_udf("double")
    def odds(features: pa.Array) -> pa.Array:
        return pa.array(trees.predict(np.array(features.to_pylist(), float).reshape(len(features), -1)) if len(features) else [], pa.float64())

    judged = labelled.where(held).select("one.kind", "one.personal", F.floor(10 * odds("one.features")).alias("step"))
    counts = judged.groupBy("kind", "step").agg(F.sum("personal").alias("right"), F.count("*").alias("n")).collect()
    steps = [(row.kind, row.step, row.right, row.n) for row in counts]
    values = trees.predict(np.array([features for _, features, _ in examples[1::2]], float))
    one = 2 / FILLINGS  # all fillings of a made-up form count as one proposal
    steps += [(kind, int(np.floor(10 * value)), one * label, one) for (kind, _, label), value in zip(examples[1::2], values)]
    return trees, {kind: _cut([step[1:] for step in steps if step[0] == kind]) for kind in PROPOSALS}


def _cut(steps: list[tuple[int, float, float]]) -> float:
    """Least odds above which nearly all proposals are personal, from (tenths of odds, personal, all)."""
    cut, right, n = np.inf, 0, 0
    for value in sorted({step[0] for step in steps}, reverse=True):
        right += sum(step[1] for step in steps if step[0] == value)
        n += sum(step[2] for step in steps if step[0] == value)
        if right >= LEAST_PRECISION * n:
            cut = value / 10
    return cut


def chosen_spans(proposed: list[dict], odds: np.ndarray, cuts: dict[str, float]) -> list[tuple[int, int, str]]:
    """Proposals above their generator's cut, accounts and then the surest first; none overlaps another."""
    ranked = [(one["kind"] != "account", -value, one) for one, value in zip(proposed, odds) if value >= cuts[one["kind"]]]
    order = list(PROPOSALS)
    chosen: list[tuple[int, int, str]] = []
    for _, _, one in sorted(ranked, key=lambda rank: rank[:2]):
        if all(b <= one["start"] or one["end"] <= a for a, b, _ in chosen):
            chosen.append((one["start"], one["end"], one["kind"]))
    return sorted(chosen, key=lambda span: (order.index(span[2]), span[0]))


def choose_spans(proposed: list[list[dict]], trees: BoostedTrees, cuts: dict[str, float]) -> list[list[tuple[int, int, str]]]:
    """The chosen proposals of each text; the trees judge those of all texts at once."""
    free = [[one for one in of_text if one["free"]] for of_text in proposed]
    features = [one["features"] for of_text in free for one in of_text]
    odds = trees.predict(np.array(features, float)) if features else np.zeros(0)
    ends = np.cumsum([len(of_text) for of_text in free])
    return [chosen_spans(of_text, odds[end - len(of_text) : end], cuts) for of_text, end in zip(free, ends)]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of each document: ``doc_id``, ``strict`` and ``spans`` (strict and chosen ones),
    arrays of struct<start, end, kind> by kind and start. A row for each row of ``doc_id, text``."""
    scanned = stored(documents.select("doc_id", scan("text").alias("found")), "personal_data")
    trees, cuts = learn_proposals(scanned)

    @F.arrow_udf(_SPANS)
    def choose(proposed: pa.Array) -> pa.Array:
        chosen = choose_spans(proposed.to_pylist(), trees, cuts)
        return struct_lists(chosen, ["start", "end", "kind"], [pa.int32(), pa.int32(), pa.string()])

    strict = F.col("found.strict")
    return scanned.select("doc_id", strict.alias("strict"), F.concat(strict, choose("found.proposed")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the strict forms, a digest of their places, all places."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("strict", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list("strict"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
