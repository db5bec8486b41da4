"""Byte-level BPE encoding and decoding over a prefix-sharing trie.

A BPE encoding has one last token for every prefix of a word, and that
token depends only on the shorter prefixes: a token ``t`` ending the prefix
is the last one exactly when the pair (last token before ``t``, ``t``)
stays unmerged.  The new words of a batch go into a trie; a depth-first
walk computes the last token of each node from its ancestors, so a prefix
shared by many words is encoded once.  The tokens of a word are then read
backwards along its path.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerflow.llm.tables import pick

# The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# White space after a space, or a space at the end: texts with these can't be cut at plain spaces.
UNEVEN_SPACES = re.compile(r" (?:\s|\Z)")

# Chunks whose ids a worker keeps between batches before it starts afresh, and rows encoded together.
CACHED_CHUNKS, BATCH_ROWS = 250_000, 256


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others follow from
    U+0100 upwards, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge ranks and special strings of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        as_bytes = functools.cache(lambda token: bytes(letters[c] for c in token))
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        if len(self.parts) != len(self.ranks):
            raise ValueError(f"{path} forms a token in more than one way")
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.sizes = {i: len(token) for i, token in by_id.items()}
        self.by_id = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The symbols that stand at one edge (0 left, 1 right) of a token while
        it is built, each with the rank of the merge that takes it up."""
        found = self.edges.get((token, side))
        if found is None:
            found, part, until = [], token, len(self.ranks)
            while part in self.parts:
                found.append((part, until))
                until = self.ranks[self.parts[part]]
                part = self.parts[part][side]
            found.append((part, until))
            self.edges[token, side] = found
        return found

    def stay_apart(self, before: bytes, token: bytes) -> bool:
        """Whether two neighbouring tokens are encoded as just these two.

        Merges run by rank, so the border falls exactly if a merge across it
        ranks before the merges that take up the two symbols at the border
        (of equal merges the left one comes first).
        """
        for left, left_until in self.edge(before, 1):
            for right, right_until in self.edge(token, 0):
                rank = self.ranks.get((left, right))
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True


class TrieEncoder:
    """Encodes texts with one vocabulary; keeps the encodings of recent chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = (re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
                        if vocabulary.special else None)
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte of a word, longest first
        for token, i in vocabulary.ids.items():
            self.endings.add_word(token.decode("latin-1"), (i, len(token)))
        self.endings.make_automaton()
        self.chunks: dict[str, bytes] = {}
        self.follows: dict[int, bool] = {}  # by the ids of two neighbours: whether they stay apart

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids (as int32 bytes) of distinct words.

        Sorted words list the trie in depth-first order: the part that a
        word shares with the one before it is the path still on the stack,
        with the last token of each of its nodes.
        """
        follows, endings, stay_apart = self.follows, self.endings.iter, self.vocabulary.stay_apart
        sizes, by_id = self.vocabulary.sizes, self.vocabulary.by_id
        found, path, lasts = {}, "", [-1]
        for word, text in sorted([(word.encode().decode("latin-1"), word) for word in words]):  # one character for each byte
            done = min(len(path), len(word))
            while word[:done] != path[:done]:
                done -= 1
            del lasts[done + 1:]
            for at, (token, size) in endings(word):
                if at < done:
                    continue  # in the shared part, or a longer token ends here
                start = at + 1 - size
                if start:
                    pair = lasts[start] << 32 | token
                    apart = follows.get(pair)
                    if apart is None:
                        apart = follows[pair] = stay_apart(by_id[lasts[start]].as_py(), by_id[token].as_py())
                    if not apart:
                        continue
                lasts.append(token)
                done = at + 1
            path, tokens, end = word, [], len(word)
            while end:
                tokens.append(lasts[end])
                end -= sizes[lasts[end]]
            tokens.reverse()
            found[text] = array("i", tokens).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as int32 bytes."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
            self.follows.clear()
        cut = [self.cut(text) for text in texts]
        chunks = self.chunks
        fresh = set().union(*cut).difference(chunks)
        # Letters, with a space before them or not, are one word; the pattern decides on the rest.
        split = {chunk: [chunk] if chunk[chunk[0] == " ":].isalpha() else WORDS.findall(chunk)
                 for chunk in fresh if chunk not in self.vocabulary.special}
        words = self.encode_words({word for parts in split.values() for word in parts})
        for chunk, parts in split.items():
            chunks[chunk] = words[chunk] if len(parts) == 1 else b"".join([words[word] for word in parts])
        for text, token in self.vocabulary.special.items():
            chunks[text] = array("i", [token]).tobytes()
        return [b"".join(map(chunks.__getitem__, text)) for text in cut]

    def cut(self, text: str) -> list[str]:
        """Chunks that no word crosses: special strings, and pieces that begin at a space before a word."""
        found = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.special:
                found.append(part)
            elif UNEVEN_SPACES.search(part):
                found += WORDS.findall(part)
            elif part:
                found += part.replace(" ", "\0 ").split("\0") if "\0" not in part else WORDS.findall(part)
        return found if "" not in found else [chunk for chunk in found if chunk]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    """One encoder per worker process and file; tasks that share the worker share its cache."""
    return TrieEncoder(Vocabulary(path))


def encode_batch(texts: list[str | None], path: str) -> pa.ListArray:
    """Token id lists of texts; null counts as empty."""
    ids = encoder(path).encode([text or "" for text in texts])
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_batch(ids: pa.ListArray, path: str) -> list[str]:
    """Texts of token id lists, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    tokens = encoder(path).vocabulary.by_id.take(ids.flatten())
    starts = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset:tokens.offset + len(tokens) + 1]
    data, lengths = memoryview(tokens.buffers()[2] or b""), ids.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum([0, *lengths])
    return [str(data[starts[a]:starts[b]], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


def encode(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key``, ``ids``.

    One row per input row, repeated rows included.  A null or empty text
    has no tokens.  Special strings inside a text become their special
    token; no others are added.  ``tokenizer`` is a byte-level BPE file
    that every executor can read.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), encode_batch(part.column(1).to_pylist(), tokenizer)], names=["key", "ids"])

    source = pick(df, key=key, text=text)
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(df: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Texts of token ids: ``key``, ``ids``, ``decoded``; null or no ids give the empty text."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                texts = pa.array(decode_batch(part.column(1), tokenizer), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["key", "ids", "decoded"])

    source = pick(df, key=key, ids=ids)
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
