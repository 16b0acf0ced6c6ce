"""Token counts, ids, round trips and packing against the tokenizer library."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curdle.llm.bpe_codec import BpeCodec, bpe_decode, bpe_encode, bpe_round_trip
from curdle.llm.packing import IdBuffers, balance, pack_documents
from curdle.llm.token_counts import token_count
from curdle.llm.vocabulary import ChunkValues, Remembered, default_tokenizer

#: Made up: parts that tokenizers treat in special ways.
PARTS = ["a", "Th", "ing", "'s", "'", "1", "\xb2", "\xbd", "İ", "\xe9", "é", "\xdf", " ", "\x1c", "\x85", " ",
         "\n", "<|endoftext|>", "<|", "一", "\U0001f600", "_", "-", "\x00", "ﬁ", "　", "\xad", "Ⱥ"]
if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
    pytest.skip("TOKENIZER_DIR names no vocabulary", allow_module_level=True)


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    mixed = ["".join(random.choices(PARTS, k=random.randint(1, 40))) for _ in range(400)]
    return [None, "", " \n", "a" * 5000, "!" * 300, "ab " * 30_000, "same text", "same text", *mixed]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_counts_ids_and_round_trip_are_the_librarys(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("other"))
    path = default_tokenizer()
    ids = bpe_encode("text", path)
    both = bpe_round_trip("text", path)
    rows = docs.select("doc_id", token_count("text", path).alias("n"), ids.alias("ids"), both.alias("both")).collect()
    decoded = {r.doc_id: r.decoded for r in docs.select("doc_id", ids.alias("ids")).select("doc_id", bpe_decode("ids", path).alias("decoded")).collect()}
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n == len(want) and row.ids == want == row.both.ids
        assert decoded[row.doc_id] == row.both.decoded == library.decode(want, skip_special_tokens=False)


def test_every_token_lies_in_one_piece(spark, texts, library):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, default_tokenizer(), with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        assert piece.length == len(piece.ids) and piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        got = [i for piece in sorted(by_doc[doc_id], key=lambda p: p.start) for i in piece.ids]
        assert got == want and all(piece.doc_tokens == len(want) for piece in by_doc[doc_id])
    for members in by_sequence.values():
        end = 0
        for piece in sorted(members, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 4096


def test_packing_an_empty_table_gives_no_pieces(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_windows_are_near_equal_and_within_capacity():
    sizes = np.random.default_rng(1).integers(1, 2000, 1000)
    loads = np.bincount(balance(sizes, 4096), sizes)
    assert loads.max() <= 4096 and sizes.sum() > 0.97 * 4096 * len(loads)
    assert balance(np.array([4096, 4096, 1]), 4096).tolist() != [0, 0, 0]
    assert len(balance(np.empty(0, np.int64), 4096)) == 0




def test_long_texts_without_spaces_take_time_in_proportion(library):
    """Digits are a word each, and so may be the characters of scripts without spaces."""
    digits, script = "1234567890" * 100_000, "\u4e00\u3002\u4e8c\uff0c3" * 70_000
    for text in (digits, script):
        want = library.encode(text, add_special_tokens=False).ids
        start = time.perf_counter()
        assert np.frombuffer(next(IdBuffers(default_tokenizer()).of(pa.array([text]))), "<u4").tolist() == [*want, 2]
        assert BpeCodec(default_tokenizer()).encode([text])[0].tolist() == want
        assert time.perf_counter() - start < 20


def test_memory_stays_bounded_and_keeps_what_is_used():
    computed = []
    memory = Remembered(lambda keys: computed.extend(keys) or map(len, keys), most=50 * 200)
    for i in range(1000):
        assert memory.of(["often", f"rare {i}", "often"]) == [5, len(f"rare {i}"), 5]
        assert len(memory.young) + len(memory.old) < 150
    assert computed.count("often") == 1


def test_packing_forgets_words_when_another_operator_asks():
    buffers = IdBuffers(default_tokenizer())
    list(buffers.of(pa.array(["some words"])))
    assert buffers.words.young
    list(ChunkValues(lambda chunks: [len(chunk) for chunk in chunks]).of(["other words"]))
    assert not buffers.words.young and not buffers.words.old
