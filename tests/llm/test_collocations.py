"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from curdle.llm import collocations as module
from curdle.llm.collocations import collocations, tile_counts


def plain(rows, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < 10:
                continue
            if len(phrase) == 2 and any(len(q) == 3 and n >= 10 and 2 * n >= a and phrase in (q[:2], q[1:]) for q, n in f.items()):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    pick = random.Random(5)
    vocabulary = [f"W{i}" for i in range(30)] + ["\xc9t\xe9", "a\xa0b", "\x1cx", "zİ"]
    rows = [(None, "en"), ("", None), (" \t ", "en")]
    for i in range(400):
        words = [vocabulary[int(pick.paretovariate(0.7)) % len(vocabulary)] for _ in range(pick.randrange(40))]
        text = "".join(word + pick.choice([" "] * 8 + ["\t", ". ", "\x0b", ",", "\x85 "]) for word in words)
        rows.append((text + " new York city " * (i % 3), pick.choice(["en", "en", "de", None])))
    return rows


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as phrase").repartition(3)
    return sorted(tuple(row) for row in collocations(docs, **options).collect())


def test_collocations_equal_plain_counts(spark, monkeypatch):
    rows = made_up_rows()
    want = plain(rows)
    assert len(want) > 100 and found(spark, rows) == want
    assert found(spark, rows, top=3) == plain(rows, 3)
    for words, pairs in ((12, 9), (0, 0), (1 << 18, 9)):  # most units then have no rank
        monkeypatch.setattr(module, "RANKED_WORDS", words)
        monkeypatch.setattr(module, "RANKED_PAIRS", pairs)
        monkeypatch.setattr(module, "HELD", 500)
        assert found(spark, rows) == want
    assert found(spark, []) == []


def test_tiles_count_like_sorting(monkeypatch):
    monkeypatch.setattr(module, "TILE_BITS", 2)
    rng = np.random.default_rng(3)
    left, right = (np.minimum(rng.pareto(1, 4000) * 3, 60).astype(np.int32) for _ in range(2))
    a, b, n = tile_counts(left, right)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))
