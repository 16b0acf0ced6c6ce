"""Prefix trie of conversations: which opening turns they share and what sharing them saves.

Each task puts its conversations, a batch at a time, into a compacted trie. A turn's place in it is
the digest of all turns up to it, so a node covering several depths can be found by the digest at
one of them, its handle: the depth in its range that the highest power of two divides. A binary
search over such depths finds where a conversation leaves the trie. Finished batches are expanded
into one row a depth, with counts already summed, and equal prefixes of different tasks are added
up by digest. A prefix that very many conversations share thus sends one row a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from curdle.llm.tables import looked_up, stored
from curdle.sources.tables import read_table

#: Conversations that share their opening turns with the first of them.
FAMILY = 20
#: Turns that a task's trie holds before it is sent on.
BATCH_TURNS = 50_000
#: Conversation numbers joined into one piece of text before they are digested in order.
IDS_AT_ONCE = 10_000

_ROOT = bytes(16)
_NODES = (
    "node binary, depth long, words long, above array<binary>, conv_id long, n_convs long, ended array<long>"
)


def _fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


class _Node:
    """The depths ``top + 1`` to ``bottom`` of a path, which no other path leaves between them."""

    __slots__ = ("path", "words", "top", "bottom", "parent", "ended", "count", "first")

    def __init__(self, path: list[bytes], words: list[int], top: int, bottom: int, parent: _Node | None):
        self.path, self.words, self.top, self.bottom, self.parent = path, words, top, bottom, parent
        self.ended: list[int] = []


class ZFastTrie:
    """Compacted trie of paths given as prefix digests, the first of them the root's."""

    def __init__(self) -> None:
        self.root = _Node([_ROOT], [0], -1, 0, None)
        self.nodes = [self.root]
        self.handles: dict[bytes, _Node] = {}
        self.heads: dict[bytes, _Node] = {}  # by the digest at the node's first depth

    def _list(self, node: _Node) -> None:
        self.handles[node.path[_fattest(node.top, node.bottom)]] = node
        self.heads[node.path[node.top + 1]] = node

    def locate(self, path: list[bytes]) -> tuple[_Node, int]:
        """The node in which the path leaves the trie, and the depth up to which both agree."""
        last = len(path) - 1
        node, low, high = self.root, 0, last
        while low < high:
            depth = _fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
                continue
            node, low = found, found.bottom
            if low > last or found.path[low] != path[low]:
                break
        else:  # the path passes this node whole and may enter one below it
            if node.bottom < last:
                node = self.heads.get(path[node.bottom + 1], node)
        agree, beyond = max(node.top, 0), min(last, node.bottom) + 1
        while beyond - agree > 1:
            middle = (agree + beyond) // 2
            if node.path[middle] == path[middle]:
                agree = middle
            else:
                beyond = middle
        return node, agree

    def insert(self, path: list[bytes], words: list[int], conversation: int) -> None:
        node, agree = self.locate(path)
        if agree < node.bottom:  # split: what lies above the parting becomes a node of its own
            upper = _Node(node.path, node.words, node.top, agree, node.parent)
            del self.handles[node.path[_fattest(node.top, node.bottom)]]
            node.top, node.parent = agree, upper
            self._list(node)
            self._list(upper)
            self.nodes.append(upper)
            node = upper
        if agree < len(path) - 1:
            node = _Node(path, words, agree, len(path) - 1, node)
            self._list(node)
            self.nodes.append(node)
        node.ended.append(conversation)

    def expanded(self) -> Iterator[tuple]:
        """A row for each depth of each node: digest, depth, words, digests above, least
        conversation, number of conversations, and those that end here."""
        for node in self.nodes:
            node.count, node.first = len(node.ended), min(node.ended, default=None)
        for node in sorted(self.nodes, key=lambda node: -node.bottom):
            if node.parent is not None:
                node.parent.count += node.count
                node.parent.first = node.first if node.parent.first is None else min(node.first, node.parent.first)
        for node in self.nodes:
            for depth in range(node.top + 1, node.bottom + 1):
                above = [node.path[depth - (1 << jump)] for jump in range(depth.bit_length())]
                ended = node.ended if depth == node.bottom else []
                yield node.path[depth], depth, node.words[depth], above, node.first, node.count, ended


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[int]]]:
    """Each conversation with the digests of its prefixes and the words of its turns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        path, words = [_ROOT], [0]
        for _, place, digest, n_words in turns:
            if place >= 0:
                path.append(xxhash.xxh3_128_digest(path[-1] + digest))
                words.append(n_words)
        yield conversation, path, words


def _node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("node", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("above", pa.list_(pa.binary())),
        ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ended", pa.list_(pa.int64())),
    ])

    def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        columns = [pa.array(column, field.type) for column, field in zip(zip(*trie.expanded()), schema)]
        yield from pa.Table.from_arrays(columns, schema=schema).to_batches(max_chunksize=10_000)

    trie, held = ZFastTrie(), 0
    for conversation, path, words in _conversations(batches):
        trie.insert(path, words, conversation)
        held += len(path)
        if held >= BATCH_TURNS:
            yield from rows(trie)
            trie, held = ZFastTrie(), 0
    if held:
        yield from rows(trie)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, place, digest, words`` of turns in order of ``turn``, null first and repeats kept.

    The digest stands for role and text, null as empty; turns with the same number are put in the
    order of their digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    narrow = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    return narrow.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "digest", "words")


def share_openings(digests: DataFrame, shared: Column, family: int = FAMILY) -> DataFrame:
    """Replace the first ``shared`` turns of each conversation by those of the first conversation of
    its family (all if it has fewer, none if it is absent).

    A row at place -1 stands for each conversation, so that those left without turns remain.
    """
    all_convs = digests.where("place = 0").select("conv_id", F.lit(-1).alias("place"), F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("words"))
    openings = digests.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("leader"), "place", "digest", "words")
    borrowed = (
        all_convs.select("conv_id", (F.col("conv_id") - F.col("conv_id") % family).alias("leader"), shared.alias("shared"))
        .join(openings, "leader").where("place < shared").select("conv_id", "place", "digest", "words")
    )
    return digests.where(F.col("place") >= shared).unionByName(borrowed).unionByName(all_convs)


def _sum_below(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Add to each node's values those of all nodes below it.

    After round k a node has the sums of the 2^k depths from its own on, so the rounds grow with the
    logarithm of the greatest depth. ``above`` holds the digests 1, 2, 4, ... turns up.
    """
    rounds = nodes.agg(F.max(F.size("above"))).first()[0] or 0
    for jump in range(rounds):
        below = (
            nodes.where(F.size("above") > jump).groupBy(F.get("above", F.lit(jump)).alias("node"))
            .agg(*[F.sum(value).alias(f"below_{value}") for value in values])
        )
        sums = [(F.col(value) + F.coalesce(f"below_{value}", F.lit(0))).alias(value) for value in values]
        others = [column for column in nodes.columns if column not in values]
        nodes = stored(nodes.join(below, "node", "left").select(*others, *sums), "trie_sums")
    return nodes


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined pieces of each node's conversations, which arrive in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for node, run in groupby(rows, key=lambda row: row[0]):
        while ids := [conversation for _, conversation in islice(run, IDS_AT_ONCE)]:
            yield pa.record_batch({"node": [node], "first": [ids[0]], "piece": [",".join(map(str, ids))]})


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's pieces, which arrive in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for node, run in groupby(rows, key=lambda row: row[0]):
        digest, comma = hashlib.sha256(), b""
        for _, _, piece in run:
            digest.update(comma + piece.encode())
            comma = b","
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each ``node``.

    A digest is taken in order, but the numbers are sorted and joined in all tasks first, so a node
    with very many of them is read as few long pieces.
    """
    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = ordered.mapInArrow(_joined_ids, "node binary, first long, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digested, "node binary, ends_sha256 string")


def prefix_trie(digests: DataFrame) -> DataFrame:
    """The trie of conversations given as ``conv_id, place, digest, words``; one row a node.

    ``conv_id`` is a node's least member and ``n_convs`` their number; ``n_children`` and
    ``n_leaves`` count its children and the childless nodes from it down; ``saved_tokens`` sums,
    from it down, the words of each node's last turn times the members beyond the first. The root
    has depth 0 and no turn. A conversation without turns (place -1 only) ends at the root. Without
    conversations there are no nodes. A conversation's digests are held in a task, some 100 bytes a turn.
    """
    ordered = digests.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    partial = stored(ordered.mapInArrow(_node_rows, _NODES), "trie_batches")
    merged = partial.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.first("depth").alias("depth"), F.first("words").alias("words"), F.first("above").alias("above"),
    )
    merged = stored(merged, "trie_nodes")
    children = merged.where("depth > 0").groupBy(F.get("above", F.lit(0)).alias("node")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "node", "left").select(
        "node", "conv_id", "depth", "above", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    nodes = _sum_below(stored(nodes, "trie_counts"), ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = looked_up(nodes.withColumn("parent", F.get("above", F.lit(0))), parents, "parent", spread_by="node")
    ends = end_digests(partial.select("node", F.explode("ended").alias("conv_id")))
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, each opened with up to three turns of the first one of
    its twenty, as chats are that start from a common prompt."""
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    return prefix_trie(share_openings(turn_digests(read_table(spark, folder, "conversations")), shared))
