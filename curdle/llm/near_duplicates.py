"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within three bits of each other meet in the middle. With one of four blocks of bits
left out, two such fingerprints differ in at most two of the bits that remain (if they differ at
all, one block that is left out holds a difference), so flipping at most one bit of each gives a
common variant. Every distinct fingerprint emits those variants; the shuffle brings equal ones
together, and the pairs that meet there are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curdle.llm.components import component_roots
from curdle.llm.tables import likely_among, stored
from curdle.sources.tables import read_table

#: Words in a shingle.
SHINGLE_WORDS = 3
#: Most bits in which linked fingerprints differ. The variants below are made for this distance.
MAX_DISTANCE = 3
#: Seed of the shingle hash.
SEED = 42
_BLOCKS = 4


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    words = (text or "").encode().lower().split()  # on bytes both know ASCII alone
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    total = np.zeros(64, np.int64)
    done = 0
    while done < count:  # in parts, to bound the memory of very long texts
        part = min(100_000, count - done)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(part)), "<u8", part)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        done += part
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number; 0 for null and for no words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        prints = (fingerprint_of(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return compute(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def variant_masks() -> list[tuple[int, int]]:
    """For each variant the bits kept and the bits then flipped; a left-out block holds its number."""
    width = 64 // _BLOCKS
    masks = []
    for block in range(_BLOCKS):
        hidden = ((1 << width) - 1) << block * width
        keep, tag = ~hidden & (1 << 64) - 1, block + 1 << block * width
        flips = [0] + [1 << bit for bit in range(64) if bit // width != block]
        masks += [(_signed(keep), _signed(flip | tag)) for flip in flips]
    return masks


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether signed fingerprints are within the distance."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_DISTANCE


def _links_in_group(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a group that reach each other within the distance.

    A search from one fingerprint to the next takes out each one it reaches, so a dense group of
    copies costs about its size and gives one link less than it has members.
    """
    links = []
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = _near(rest, one)
            found = rest[near]
            links += [(one, other) for other in found]
            reached += list(found)
            rest = rest[~near]
    return links


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checked links among rows sorted by variant."""

    def found(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(variants, prepend=variants[0] ^ 1))
        sizes = np.diff(starts, append=len(variants))
        pair = starts[sizes == 2]
        a, b = prints[pair], prints[pair + 1]
        near = _near(a, b)
        links = set(zip(a[near].tolist(), b[near].tolist()))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            links.update((int(a), int(b)) for a, b in _links_in_group(prints[start : start + size]))
        columns = np.array(sorted(links), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])

    # The last group of a batch may go on in the next one. A group is bounded: its members share
    # all but one of 48 bits, which leaves 49 * 2^16 fingerprints, or 26 MB.
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        variants, prints = (column.to_numpy() for column in batch.columns)
        if held and held[0][0][0] == variants[-1]:
            held.append((variants, prints))
            continue
        last = np.searchsorted(variants, variants[-1])
        held.append((variants[:last], prints[:last]))
        whole = [np.concatenate(parts) for parts in zip(*held)]
        if len(whole[0]):
            yield found(*whole)
        held = [(variants[last:], prints[last:])]
    if held:
        yield found(*(np.concatenate(parts) for parts in zip(*held)))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within three bits of each other."""
    fingerprint = F.col("fingerprint")
    variants = [fingerprint.bitwiseAND(keep).bitwiseXOR(F.lit(flip)) for keep, flip in variant_masks()]
    # Fingerprints are few bytes and would meet in few tasks, each of which then emits 196 times its
    # rows. They are dealt by their hash, since rows that are spread by a column are not spread again.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    emitted = prints.repartition(tasks, F.xxhash64("fingerprint")).select(F.explode(F.array(*variants)).alias("variant"), "fingerprint")
    met = emitted.repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(_links, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint and the least doc_id among those it is linked to, over any
    number of links: columns ``doc_id, fingerprint, component_id``.

    Texts without words share fingerprint 0 and are linked like others. Repeated rows give a row
    each. A row without doc_id takes part but never names its group.
    """
    prints = stored(documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = component_roots(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(first, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with the least doc_id of their group, all columns kept.

    Rows that share a doc_id count as one document, of which one row stays. Rows without doc_id
    cannot be named and stay as they are.
    """
    leads = F.col("doc_id") == F.col("component_id")
    groups = near_duplicate_groups(documents, shingle_words).where("doc_id is not null")
    ids = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and(leads).alias("all"), F.bool_or(leads).alias("any")), "group_members")
    # Most documents have no copy. Only those that may have one are joined and compared, texts and all.
    copied = likely_among(ids.where("n > 1 or not all"), "doc_id")
    named = documents.where(F.col("doc_id").isNotNull())
    first = named.where(copied).join(ids.where("any").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    unnamed = documents.where(F.col("doc_id").isNull())
    return named.where(~copied).unionByName(first.select(documents.columns)).unionByName(unnamed)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and fingerprint (16 hexadecimal digits) of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
