"""Byte-pair vocabularies whose tokens mark the end of a word, and the texts' split into words.

White space separates pre-tokens in these tokenizers and never becomes part of a token, so a
text's tokens are those of its white-space separated chunks, one after the other. Each Python
worker therefore works out a chunk once and looks it up afterwards.
"""

from __future__ import annotations

import json
import os
import re
import weakref
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, compress, islice, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Rank of a pair that no merge joins.
NO_MERGE = np.iinfo(np.int32).max
#: Bytes in each generation of what a worker remembers of chunks, and of words, about; and bytes that
#: an entry takes beside its key.
REMEMBERED, ENTRY = 28_000_000, 150
#: Characters of text taken at once as Python objects, and bytes as Arrow data, to bound a worker's memory.
SLICE, ARROW_SLICE = 1_000_000, 8_000_000

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[^{_SPACES}]+")

#: The tokenizer's own split of normalised text ...
_WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: ... and the same for a chunk whose characters all lie below U+0250, where no character has
#: another normal form and the only digits that are not decimal are superscripts and fractions.
#: Chunks are joined by line ends, each of which is a match of its own.
_LATIN_WORD = re.compile(r"\n|'(?:s|t|re|ve|m|ll|d)|[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\w\n]+|_+)+")
_LATIN_END = "\u0250"


def default_tokenizer() -> str:
    """The word-ended vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def chunks_of(text: str) -> list[str]:
    """White-space separated chunks; the separators U+001C to U+001F are not white space here."""
    if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
        return _CHUNK.findall(text)
    return text.split()


def strings(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a column batch, a few at a time as Python objects."""
    for start in range(0, len(texts), 200):
        yield from texts.slice(start, 200).to_pylist()


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in runs of bounded total length, null as empty text."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= SLICE:
            yield run
            run, size = [], 0
    if run:
        yield run


def array_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts of a column batch in runs of bounded total size, null as empty text."""
    filled = pc.fill_null(texts, "")
    total = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(filled):
        end = int(np.searchsorted(total, (total[start - 1] if start else 0) + ARROW_SLICE)) + 1
        yield filled.slice(start, end - start)
        start = end


def distinct_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct chunks of the texts, the number of each chunk in them, and where each text's end."""
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():  # no white space here, but to Arrow
        lists = pa.array([chunks_of(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    else:
        lists = pc.utf8_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), ends


class Remembered:
    """Values of strings, worked out once and forgotten when they are no longer used.

    The memory has two generations of bounded size. When the younger is full, the older is dropped;
    what is asked for again moves to the younger in time, so frequent strings stay.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int = REMEMBERED):
        self.compute, self.most = compute, most
        self.clear()

    def clear(self) -> None:
        self.young, self.old, self.size = {}, {}, 0

    def of(self, keys: list[str]) -> list:
        """The value of each key, in order."""
        if self.size >= self.most:
            self.young, self.old, self.size = {}, self.young, 0
        values = list(map(self.young.get, keys))
        missing = list(compress(range(len(keys)), map(is_, values, repeat(None))))
        if missing:
            asked = {keys[i] for i in missing}
            known = asked & self.old.keys()
            self.young.update((key, self.old[key]) for key in known)
            new = list(asked - known)
            if new:
                self.young.update(zip(new, self.compute(new)))
            self.size += sum(map(len, asked)) + ENTRY * len(asked)
            for i in missing:
                values[i] = self.young[keys[i]]
        return values


_latest: Callable[[], Remembered | ChunkValues | None] = lambda: None


def take_turn(memory: Remembered | ChunkValues) -> None:
    """Drop what another operator remembers: a Python worker serves one after another."""
    global _latest
    latest = _latest()
    if latest is not memory:
        if latest is not None:
            latest.clear()
        pa.default_memory_pool().release_unused()
        _latest = weakref.ref(memory)


class ChunkValues:
    """What ``compute`` gives for each chunk of a text, and what it remembers of words meanwhile.

    The values are dropped as soon as another operator asks, or once nothing else refers to them.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], words: Remembered | None = None, most: int = REMEMBERED):
        self.chunks, self.words = Remembered(compute, most), words

    def clear(self) -> None:
        self.chunks.clear()
        if self.words is not None:
            self.words.clear()

    def of(self, texts: list[str]) -> Iterator[list]:
        """For each text the values of its chunks, in order."""
        take_turn(self)
        split = [chunks_of(text) for text in texts]
        values = iter(self.chunks.of(list(chain.from_iterable(split))))
        return (list(islice(values, len(chunks))) for chunks in split)


def joined_by_owner(parts: list[bytes], owners: list[int], count: int) -> list[bytes]:
    """The parts of each owner end to end; those of one owner lie next to each other."""
    joined = [b""] * count
    starts = np.flatnonzero(np.diff(owners, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(owners)]):
        joined[owners[start]] = parts[start] if end == start + 1 else b"".join(parts[start:end])
    return joined


class WordBpe:
    """Vocabulary, merges and pre-tokenizer of one tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        codes = left << 32 | right
        self._ranks = np.argsort(codes).astype(np.int32)
        self._codes = codes[self._ranks]

        self._latin = _WORD_PATTERN in json.dumps(content["pre_tokenizer"]).replace("\\\\", "\\")
        # Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        letters = {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}
        self._inner = np.array([vocabulary[letters[byte]] for byte in range(256)], np.int32)
        self._last = np.array([vocabulary[letters[byte] + suffix] for byte in range(256)], np.int32)

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer itself, for texts beyond plain Latin letters."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_file(self.path)

    @cached_property
    def tokens(self) -> dict[int, str]:
        """Text of each id, special tokens included."""
        with open(self.path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        return {i: token for token, i in (vocabulary | self.special).items()}

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._codes.tolist(), self._ranks.tolist()))

    def words(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        """All pre-tokens of the chunks, normalised, with the index of the chunk each is from."""
        latin, others = [], []
        for i, chunk in enumerate(chunks):
            if self._latin and (chunk.isascii() or max(chunk) < _LATIN_END) and "<" not in chunk:
                latin.append(i)
            elif self._special and self._special.search(chunk):
                others += [(part, i) for part in self._special.split(chunk) if part]
            else:
                others.append((chunk, i))
        found = _LATIN_WORD.findall("\n".join([chunks[i] for i in latin]).lower())
        ends = np.fromiter(map("\n".__eq__, found), bool, len(found))
        words = list(compress(found, ~ends))
        owners = np.array(latin, np.int64)[np.cumsum(ends)[~ends]].tolist() if latin else []
        for part, i in others:
            if part in self.special:
                found = [part]
            else:
                text = self.library.normalizer.normalize_str(part)
                found = [text[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            words += found
            owners += [i] * len(found)
        return words, owners

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The single-byte ids of the words end to end, and each word's length in bytes."""
        text = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        ends = np.flatnonzero(text == 10)  # words hold no white space
        ids = self._inner[text]
        ids[ends - 1] = self._last[text[ends - 1]]
        return ids[text != 10], np.diff(ends, prepend=-1) - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, NO_MERGE where there is none."""
        codes = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        return np.where(self._codes[at] == codes, self._ranks[at], NO_MERGE)


@lru_cache(maxsize=4)
def load(path: str) -> WordBpe:
    """The tokenizer file, read once in each Python process."""
    return WordBpe(path)
