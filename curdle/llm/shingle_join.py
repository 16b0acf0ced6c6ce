"""Near copies by the share of word shingles that two documents have in common.

Documents may only link if few of their shingles differ. Each set of shingles is dealt into more
parts than may differ, so that linked sets agree in a whole part; the digests of the parts bring
together bundles of sets that may link. Within a bundle, every set is searched for among the
others: its inverted lists are split into short ones, which are merged, and the longest, in which
only documents that the merge left in play are looked for by binary search (DivideSkip).
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.components import Joined, component_roots
from curdle.llm.tables import likely_among, looked_up, stored
from curdle.llm.vocabulary import slices, strings
from curdle.sources.tables import read_table

#: Words in a shingle.
SHINGLE_WORDS = 3
#: Least share of common shingles that links two documents, in percent.
LEAST_PERCENT = 90
#: Shingles of a bundle that one task searches at a time.
BLOCK_SHINGLES = 100_000
#: Weight of a list's length against the number of lists when they are split.
MERGE_COST = 0.01

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Other 64-bit numbers for 64-bit numbers, one for one."""
    values = (values ^ np.uint64(salt)) * _ODD
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(29)


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Digests of the text's distinct shingles, ascending; of all its words if it has fewer."""
    words = (text or "").encode().lower().split()  # on bytes both know ASCII alone
    width = min(shingle_words, len(words))
    if not width:
        return np.empty(0, np.uint64)
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined ^ digests[i : i + count])
    return np.unique(joined)


def set_digest(found: np.ndarray) -> int:
    """One signed number for a set of shingles."""
    return int((_mixed(found, 1).sum() ^ np.uint64(len(found))).view(np.int64))


class PartDigests:
    """Digests of parts of a set, one at least of which any two linked sets share.

    If two sets link and the smaller has n shingles, at most n * (100 - percent) / percent differ.
    Sizes fall into bands; a set is dealt into parts for its own band and for each lower one that
    may hold a partner. There is one part more than may differ, and a few to spare: linked sets
    agree in more parts than are empty, so in one that is not. A set with too many empty parts is
    also dealt by another order, and its partners, whose empty parts are mostly the same, likewise.
    """

    def __init__(self, percent: int):
        if not 80 <= percent <= 100:
            raise ValueError(f"the least share of common shingles must lie from 80 to 100 percent, not {percent}")
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(int(self.edges[-1] * 1.3) + 1)
        self.spare = 4 * math.exp(-percent / max(1, 100 - percent) / 1.56)

    def _parts(self, band: int) -> tuple[int, int]:
        """Most shingles that differ in the band, and the parts to spare."""
        differ = (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent
        return differ, int(differ * self.spare)

    def of(self, found: np.ndarray) -> np.ndarray:
        """Digests of the parts; none if no other set can link."""
        size, digests = len(found), []
        least = max(1, -(-size * self.percent // 100))
        for band in range(bisect_right(self.edges, least) - 1, bisect_right(self.edges, size)):
            differ, spare = self._parts(band)
            if not differ:
                continue
            parts, order, empty = differ + 1 + spare, 0, spare + 1
            while empty > spare:
                values = np.sort(_mixed(found, order)) if order else found
                part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
                sums = np.add.reduceat(_mixed(values, 2), starts)
                digests.append(_mixed(sums ^ _mixed(part[starts], band << 32 | order << 8 | 3)))
                empty, order = parts - len(starts), order + 1
        return np.concatenate(digests) if digests else np.empty(0, np.uint64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, parts)]).astype(np.int32), pa.array(flat, pa.int64()))


def shingle_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, node, parts, met``: the digest of each document's set and of its parts.

    Sets that meet in the same run of rows are linked at once (``met``) and send a shared part once,
    so that a part which very many documents share sends few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = PartDigests(percent)
        none = np.empty(0, np.int64)
        for batch in batches:
            done = 0
            for texts in slices(strings(batch["text"])):
                sizes, nodes, parts, met = [], [], [], []
                first_with: dict[int, int] = {}
                joined = Joined()
                for text in texts:
                    found = shingles(text, shingle_words)
                    node = set_digest(found) if len(found) else None
                    new, links = none, none
                    if node is not None and node not in first_with:
                        first_with[node] = node
                        mine = digests.of(found).view(np.int64)
                        holders = [first_with.setdefault(part, node) for part in mine.tolist()]
                        new = mine[np.array(holders, np.int64) == node]
                        others = joined.new((holder, node) for holder in set(holders) - {node})
                        links = np.array([holder for holder, _ in others], np.int64)
                    for column, value in zip((sizes, nodes, parts, met), (len(found), node, new, links)):
                        column.append(value)
                ids = batch["doc_id"].slice(done, len(texts))
                done += len(texts)
                columns = [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(parts), _lists(met)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "parts", "met"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, node long, parts array<long>, met array<long>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _same_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each set to the first with the same part; rows arrive sorted by part."""
    last_part, last_first = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        part, node = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        firsts = node[starts]
        if part[0] == last_part:
            firsts[0] = last_first
        last_part, last_first = part[-1], firsts[-1]
        first = np.repeat(firsts, np.diff(starts, append=len(part)))
        links = np.stack([first, node], 1)[first != node].tolist()
        links = np.array(list(Joined().new(links)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def bundles(sets: DataFrame) -> DataFrame:
    """``node, root`` of all sets that share a part with another, over any number of steps."""
    parts = sets.select(F.explode("parts").alias("part"), "node")
    shared = parts.repartition("part").sortWithinPartitions("part").mapInArrow(_same_part, "a long, b long")
    return component_roots(shared.unionByName(sets.select(F.explode("met").alias("a"), F.col("node").alias("b"))))


class InvertedLists:
    """The sets in which each shingle occurs, searched by number of common shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(one) for one in sets], np.int64)
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.starts = np.flatnonzero(np.append(True, np.diff(every[order]) > 0))
        self.shingles = every[order][self.starts]
        self.ends = np.append(self.starts[1:], len(every))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """Numbers of all sets with the least share of shingles in common with the query."""
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        # The smallest partner has percent * size shingles, all of them in common.
        least = max(1, -(-len(query) * self.percent // 100))
        if len(at) < least:
            return np.empty(0, np.int64)
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        longest = int(self.ends[at[-1]] - self.starts[at[-1]])
        n_long = min(least - 1, int(least / (MERGE_COST * math.log2(longest) + 1)))
        lists = [self.owners[self.starts[i] : self.ends[i]] for i in at.tolist()]
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = heapq.merge(*(one.tolist() for one in short))
        counted = [(owner, sum(1 for _ in run)) for owner, run in groupby(merged)]
        found = np.array([pair for pair in counted if pair[1] >= least - n_long], np.int64).reshape(-1, 2)
        owners, common = found[:, 0], found[:, 1]
        for one in long:
            place = np.minimum(np.searchsorted(one, owners), len(one) - 1)
            common = common + (one[place] == owners)
        union = len(query) + self.sizes[owners] - common
        return owners[100 * common >= self.percent * union]

    def links_among(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Links that join all indexed sets which reach each other.

        Sets linked to the first one are joined through it, so only the others are searched for: a
        dense bundle takes one search.
        """
        near = self.linked(sets[0])
        yield from ((0, other) for other in near.tolist() if other)
        if len(sets) > 2:
            for one in np.setdiff1d(np.arange(1, len(sets)), near).tolist():
                yield from ((one, other) for other in self.linked(sets[one]).tolist() if other != one)


def _found_links(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links among the texts of each ``root, block``, or of its queries with the others if it has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (
            row
            for batch in batches
            for row in zip(batch["root"].to_pylist(), batch["block"].to_pylist(), batch["query"].to_pylist(), strings(batch["text"]))
        )
        for _, group in groupby(every, key=lambda row: row[:2]):
            sets: dict[int, np.ndarray] = {}
            index, nodes, links = None, [], []
            for _, _, query, text in group:
                found = shingles(text, shingle_words)
                if not len(found):
                    continue
                if not query:
                    sets[set_digest(found)] = found
                    continue
                if index is None and sets:
                    nodes, index = list(sets), InvertedLists(list(sets.values()), percent)
                if index is not None:
                    node = set_digest(found)
                    links += [(node, nodes[other]) for other in index.linked(found).tolist() if nodes[other] != node]
            if index is None and len(sets) > 1:
                nodes, members = list(sets), list(sets.values())
                links = [(nodes[a], nodes[b]) for a, b in InvertedLists(members, percent).links_among(members)]
            if links:
                columns = np.array(list(Joined().new(links)), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])

    placed = rows.select("root", "block", "query", "text").repartition("root", "block")
    return placed.sortWithinPartitions("root", "block", "query").mapInArrow(run, "a long, b long")


def similar_links(documents: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between digests of sets that join all similar ones.

    A bundle of any size is searched in blocks, each together with the bundle's first set. Sets that
    this leaves apart from the first one are then searched for in all other blocks; a link between
    two blocks that neither search finds would lie within one joined group.
    """
    one_doc = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = stored(one_doc.join(bundles(sets), "node"), "shingle_bundles")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = looked_up(members, blocks, "root", spread_by="node")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = documents.select("doc_id", "text").where(likely_among(members, "doc_id"))
    members = stored(members.join(texts, "doc_id"), "shingle_members")

    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    first = members.where("node = root and blocks > 1").select("root", everywhere, "text")
    rows = members.select("root", "block", "text").unionByName(first).withColumn("query", F.lit(False))
    links = stored(_found_links(rows, shingle_words, percent), "shingle_links")

    split = members.where("blocks > 1")
    if split.isEmpty():
        return links
    joined = component_roots(links).withColumnRenamed("root", "group")
    grouped = split.join(joined, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first_group = grouped.where("node = root").select("root", F.col("group").alias("first_group"))
    apart = looked_up(grouped, first_group.distinct(), "root", spread_by="node").where("group <> first_group")
    queries = apart.select("root", F.col("block").alias("own"), everywhere, "text").where("block <> own").drop("own")
    if queries.isEmpty():
        return links
    rows = split.select("root", "block", "text", F.lit(False).alias("query"))
    return links.unionByName(_found_links(rows.unionByName(queries.withColumn("query", F.lit(True))), shingle_words, percent))


def similar_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: each document's number of distinct shingles and the least
    doc_id among those it is linked to, over any number of links.

    Two documents link if at least ``percent`` of all their shingles are common to both. A document
    without words links with nothing. Repeated rows give a row each. A row without doc_id has no
    group and takes no part.
    """
    sets = stored(shingle_sets(documents, shingle_words, percent), "shingle_sets")
    named = sets.where("doc_id is not null")
    roots = component_roots(similar_links(documents, named, shingle_words, percent))
    nodes = named.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = looked_up(rooted.select("node", "root"), first, "root", spread_by="node").select("node", "component_id")
    found = looked_up(sets.select("doc_id", "n_shingles", "node"), groups, "node", spread_by="doc_id")
    named_group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", named_group.alias("component_id"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by 90% common three-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"))
