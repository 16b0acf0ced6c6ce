"""The shingle join against all pairs."""

import random
import re

import numpy as np

from curdle.llm import shingle_join
from curdle.llm.shingle_join import InvertedLists, PartDigests, shingles, similar_groups

SCHEMA = "doc_id long, text string, node long"


def plain_set(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def all_pairs(texts):
    sets = [plain_set(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(one), group[i]) for i, one in enumerate(sets)]


def made_up_texts(seed):
    """Made-up texts: copies with a few words changed, chains of them, and odd ones."""
    pick = random.Random(seed)
    texts = [None, "", " \t\x0b", "One", "one", "one two", "ONE two", "one two three", "\xc9t\xe9 \xa0 x", "\xe9t\xe9 \xa0 x"]
    for _ in range(25):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.choice([9, 11, 12, 14, 20, 35, 60, 130, 400]))]
        for _ in range(pick.choice([1, 2, 6, 12])):
            texts.append(" ".join(words))
            for _ in range(pick.choice([0, 1, 1, 2, len(words) // 60])):
                words[pick.randrange(len(words))] = f"w{pick.randrange(300)}"
            if pick.random() < 0.3:
                words.append("more")
    return texts


def groups(spark, texts):
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], SCHEMA).repartition(5)
    return sorted(tuple(row) for row in similar_groups(docs).collect())


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    assert groups(spark, made_up_texts(1)) == all_pairs(made_up_texts(1))
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 100)  # bundles then span many blocks
    assert groups(spark, made_up_texts(2)) == all_pairs(made_up_texts(2))


def test_odd_tables(spark):
    assert groups(spark, []) == []
    long = "word " * 200_000
    docs = spark.createDataFrame([(None, "a b c", 1), (3, "a b c", 1), (3, "a b c", 1), (5, long + "x", 1), (6, long + "x", 1)], SCHEMA)
    found = sorted(similar_groups(docs).collect(), key=str)
    assert [tuple(row) for row in found] == [(3, 1, 3), (3, 1, 3), (5, 2, 5), (6, 2, 5), (None, 1, None)]


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for percent in (80, 90, 95):
        digests = PartDigests(percent)
        for size in [4, 9, 10, 11, 12, 19, 20, 45, 100, 1000, 20_000] * 20:
            common = rng.integers(0, 2**64, size, np.uint64)
            differ = size * (100 - percent) // percent
            extra = rng.integers(0, 2**64, differ, np.uint64)
            cut = rng.integers(0, differ + 1)
            a, b = np.unique(np.append(common, extra[:cut])), np.unique(np.append(common, extra[cut:]))
            if differ:
                assert np.intersect1d(digests.of(a), digests.of(b)).size


def test_search_finds_what_plain_counting_finds():
    texts = [text for text in made_up_texts(3) if plain_set(text)]
    sets = [shingles(text) for text in texts]
    index = InvertedLists(sets, 90)
    for one in [*sets, np.sort(sets[-1] + np.uint64(1)), np.append(sets[0], np.uint64(2**64 - 1))]:
        near = [i for i, other in enumerate(sets) if 100 * np.intersect1d(one, other).size >= 90 * np.union1d(one, other).size]
        assert index.linked(one).tolist() == near
