"""The prefix trie of conversations against a plain enumeration of all prefixes."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from curdle.llm import conversation_trie
from curdle.llm.conversation_trie import conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def every_prefix(rows):
    """Rows of the trie from all prefixes of all rebuilt conversations."""
    turns = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        role, text = role or "", text or ""
        tie = hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest()  # turns that share a number
        turns[conversation].append((turn is not None, turn or 0, tie, role, text))
    own = {c: [t[3:] for t in sorted(found)] for c, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in own:
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        parts = [below(child) for child in children[path]]
        return sum(p[0] for p in parts) or 1, sum(p[1] for p in parts) + (len(members[path]) - 1) * words

    return sorted(
        (min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(children[path]), *below(path),
         hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, ids in members.items()
    )


def trie_rows(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/conversations.parquet")
    found = conversation_prefixes(spark, str(folder)).collect()
    return sorted(tuple(-1 if value is None else value for value in row) for row in found)


def made_up_rows(seed, n, longest):
    """Made-up chats that share many openings, with nulls and repeated turns."""
    pick = random.Random(seed)
    rows = []
    for c in range(n):
        for turn in range(pick.choice([1, 2, 3, 5, longest])):
            text = pick.choice(["hi", "hi", "hi there", "a\tb \x0bc", "", None, "\xa0 x"])
            rows.append((c + 7, pick.choice([turn] * 9 + [None]), pick.choice(["user"] * 5 + [None]), text, "e"))
    return rows + rows[:5]


def test_trie_equals_every_prefix(spark, tmp_path, monkeypatch):
    for seed, batch in enumerate((50_000, 40)):
        monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch)
        monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 3)
        rows = made_up_rows(seed, 120, 40)
        rows += [(1000 + c, turn, "user", "same words", "e") for c in range(60) for turn in range(20)]
        assert trie_rows(spark, rows, tmp_path / str(seed)) == every_prefix(rows)


def test_no_conversations_give_no_nodes(spark, tmp_path):
    assert trie_rows(spark, [], tmp_path) == []
