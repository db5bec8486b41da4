"""Alignment of the tokens that two tokenizers give for the same text.

Both tokenizers say where their tokens lie: one in characters, the other in
bytes.  These spans are coarse cuts.  Tokens that end inside a character,
and byte tokens for characters that a vocabulary lacks, are placed by the
bytes that they stand for.  Places where tokens of both end cut a text into
groups, and all tokens that share a group are linked.

No token of either vocabulary crosses a plain space between two words, so a
word gives the same groups wherever it stands and is aligned once for many
texts.  How many documents hold a linked pair of ids is counted over the
whole corpus: texts are taken in blocks, and only the distinct pairs of a
block meet their counts.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.bpe import byte_letters
from ledgerflow.llm.tables import pick, written

# Spaces that no token crosses; longer white space stays in one piece with the words around it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

# Words whose alignment a worker keeps, and the longest of them; words encoded together.
KEPT_WORDS, KEPT_LENGTH, TOGETHER = 400_000, 64, 2048

# Documents and links after which a block ends.  Larger blocks repeat fewer pairs; smaller ones need less memory.
BLOCK_DOCUMENTS, BLOCK_LINKS = 8192, 12_000_000


class Aligner:
    """Aligns words under a byte-level vocabulary (A) and one of pieces with byte fallback (B)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.by_bytes = Tokenizer.from_file(bytes_path)
        self.by_bytes.encode_special_tokens = True  # their strings in a text are plain text
        self.by_pieces = pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        letters = byte_letters()
        tokens_a = {i: bytes(letters[c] for c in t) for t, i in self.by_bytes.get_vocab(with_added_tokens=False).items()}
        self.tokens_a = [tokens_a.get(i, b"") for i in range(max(tokens_a) + 1)]
        self.tokens_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else
                         pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens], np.int64) for tokens in (self.tokens_a, self.tokens_b))
        self.marked = [f"{i}{mark}" for tokens, last in ((self.tokens_a, "|"), (self.tokens_b, ";"))
                       for i in range(len(tokens)) for mark in (",", last)]
        self.words: dict[str, tuple | None] = {}

    def ends(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids of A and B for a text behind a space, and the byte where each token ends; None if tokens don't give back the text."""
        found = self.by_bytes.encode(f" {text}", add_special_tokens=False)
        plain = f" {text}".encode()
        told_a = found.ids
        told_b, ends_b = zip(*[(piece.id, piece.end) for piece in self.by_pieces.encode(text, return_type="proto").pieces])
        if (b"".join(map(self.tokens_a.__getitem__, told_a)) != plain
                or b"".join(map(self.tokens_b.__getitem__, told_b)) != plain):
            return None
        ids_a, ids_b, ends_b = np.array(told_a), np.array(told_b), np.array(ends_b) + 1
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(told_a)).reshape(-1, 2)
        ends_a = spans[:, 1]
        if len(plain) > len(text) + 1:  # characters to bytes
            data = np.frombuffer(plain, np.uint8)
            starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            inside = np.append(spans[1:, 0] < ends_a[:-1], False)  # the next token begins in the same character
            ends_a = np.where(inside, np.cumsum(self.sizes_a[ids_a]), starts[ends_a])
        single = self.sizes_b[ids_b] == 1  # tokens of one byte, also those that stand for a part of a character
        return ids_a, ends_a, ids_b, np.where(single, np.cumsum(self.sizes_b[ids_b]), ends_b)

    def align(self, words: list[str]) -> Iterator[tuple | None]:
        """For each word: counts of A tokens, B tokens and groups, the groups as text (each ends with a semicolon), and the linked pairs as 64-bit numbers."""
        found = self.ends(" ".join(words))
        if found is None:
            if len(words) == 1:
                yield None
            else:
                yield from self.align(words[:len(words) // 2])
                yield from self.align(words[len(words) // 2:])
            return
        ids_a, ends_a, ids_b, ends_b = found
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        upto_a, upto_b = (np.append(0, np.searchsorted(ends, cuts, "right")) for ends in (ends_a, ends_b))
        in_a, in_b = np.diff(upto_a), np.diff(upto_b)
        # Each A token meets all B tokens of its group.
        times = np.repeat(in_b, in_a)
        linked = np.append(0, np.cumsum(times))
        meets = np.arange(linked[-1]) - np.repeat(linked[:-1], times) + np.repeat(np.repeat(upto_b[:-1], in_a), times)
        pairs = (np.repeat(ids_a, times) << 32 | ids_b[meets]).tobytes()
        # The tokens of a group stand together, first those of A; the last of each kind has another mark behind it.
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        place_a, place_b = (np.arange(len(ids)) + np.repeat(others, sizes) for ids, others, sizes in
                            ((ids_a, upto_b[:-1], in_a), (ids_b, upto_a[1:], in_b)))
        order[place_a], order[place_b] = 2 * ids_a, 2 * (ids_b + len(self.tokens_a))
        order[place_a[upto_a[1:] - 1]] += 1
        order[place_b[upto_b[1:] - 1]] += 1
        tell, order = self.marked.__getitem__, order.tolist()
        last = np.searchsorted(cuts, np.cumsum([len(word.encode()) + 1 for word in words]), "right")
        rows = [last, upto_a[last], upto_b[last], linked[upto_a[last]]]
        before = [0, 0, 0, 0]
        for here in zip(*(row.tolist() for row in rows)):
            (g, a, b, n), (g0, a0, b0, n0), before = here, before, here
            yield a - a0, b - b0, g - g0, "".join(map(tell, order[a0 + b0:a + b])), pairs[8 * n0:8 * n]

    def texts(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text: counts of A tokens, B tokens and groups, the groups as text, and all linked pairs."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        cut = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        fresh = sorted({word for words in cut for word in words}.difference(self.words))
        found, together, size = {}, [], 0
        for word in fresh:
            if not word or word[-1].isspace():  # its white space would run into that of the next word
                found[word] = next(self.align([word]))
                continue
            together.append(word)
            size += len(word)
            if len(together) == TOGETHER or size > 16 * TOGETHER:
                found.update(zip(together, self.align(together)))
                together, size = [], 0
        if together:
            found.update(zip(together, self.align(together)))
        self.words.update((word, result) for word, result in found.items() if len(word) <= KEPT_LENGTH)
        for words in cut:
            parts = [self.words[word] if word in self.words else found[word] for word in words]
            if not parts or None in parts:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
            else:
                n_a, n_b, n_groups, groups, pairs = zip(*parts)
                yield sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], np.frombuffer(b"".join(pairs), np.int64)


@functools.lru_cache(maxsize=1)
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One aligner per worker process; tasks that share the worker share its words."""
    return Aligner(bytes_path, pieces_path)


def packed(places: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places and their counts in few bytes: bytes of the same rank stand together and compress well."""
    steps = np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    counts = times.astype("<u4").view(np.uint8).reshape(-1, 4).T
    data = np.concatenate([steps, counts]).tobytes()
    return len(places).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and counts from :func:`packed`."""
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 8 * size, "zstd", asbytes=True), np.uint8).reshape(2, 4, size)
    steps, times = (np.ascontiguousarray(part.T).view("<u4")[:, 0].astype(np.int64) for part in planes)
    return np.cumsum(steps), times


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def blocks(rows: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Aligned texts in blocks: ``block``, ``key``, token counts, ``groups_sha256``, and ``links`` as places in the block's pairs.

    The first row of a block has its distinct ``pairs``, and in how many of its documents (``holders``) each stands.
    """
    kind = rows.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, block long, {', '.join(f'{name} long' for name in COUNTS)}, groups_sha256 string, "
              "links binary, pairs array<long>, holders array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, counts, digests, links, size = TaskContext.get().partitionId() << 32, [], [], [], [], 0

        def block() -> pa.RecordBatch:
            pairs, places, holders = np.unique(np.concatenate([p for p, _ in links]), return_inverse=True, return_counts=True)
            ends = np.cumsum([0, *(len(p) for p, _ in links)])
            told = [packed(places[a:b], times) for a, b, (_, times) in zip(ends, ends[1:], links)]
            rest = [None] * (len(links) - 1)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), pa.array([number] * len(links), pa.int64()),
                 *(pa.array(column, pa.int64()) for column in zip(*counts)), pa.array(digests, pa.string()), pa.array(told, pa.binary()),
                 pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([holders.astype(np.int32), *rest], pa.list_(pa.int32()))],
                names=["key", "block", *COUNTS, "groups_sha256", "links", "pairs", "holders"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                keys.append(part.column(0))
                for n_a, n_b, n_groups, groups, pairs in aligner(bytes_path, pieces_path).texts([t or "" for t in part.column(1).to_pylist()]):
                    counts.append((n_a, n_b, n_groups, len(pairs)))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
                    links.append(np.unique(pairs, return_counts=True))
                    size += len(links[-1][0])
                if len(links) >= BLOCK_DOCUMENTS or size >= BLOCK_LINKS:
                    yield block()
                    number, keys, counts, digests, links, size = number + 1, [], [], [], [], 0
        if links:
            yield block()

    return rows.mapInArrow(run, schema)


def align_tokenizers(df: DataFrame, bytes_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each text.

    A is a byte-level BPE file of the tokenizers library, B a sentencepiece
    BPE model with byte fallback; every executor must be able to read them.
    A encodes the text behind a space, as B does by itself.  Returns ``key``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups`` (parts between the places
    where tokens of both end), ``n_links`` (pairs of tokens in one group),
    ``n_best`` (links whose pair of ids stands in as many documents as any
    pair of that A id), ``count_sum`` (documents with the link's pair,
    summed over links) and ``groups_sha256`` (digest of the ids, written
    ``a1,a2|b1;a3|b2,b3``).  One row per input row, repeated rows included.
    Null and empty texts, and texts that the tokens don't give back byte by
    byte, have no tokens: zeros and an empty digest.  Further columns are
    ignored.
    """
    rows = pick(df, key=key, text=text)
    kind = rows.schema["key"].dataType.simpleString()
    aligned = written(blocks(rows, bytes_path, pieces_path), "token-links")
    first = aligned.where("pairs is not null")
    counts = (first.select(F.inline(F.arrays_zip("pairs", "holders"))).groupBy("pairs").agg(F.sum("holders").alias("documents"))
              .withColumn("id_a", F.shiftright("pairs", 32)))
    # At most as many rows for an A id as B has ids.
    most = F.max("documents").over(Window.partitionBy("id_a"))
    counts = written(counts.select(F.col("pairs").alias("pair"), "documents", (F.col("documents") == most).alias("best")), "pair-counts")
    met = (first.select("block", F.posexplode("pairs").alias("place", "wanted")).join(counts, F.col("wanted") == F.col("pair"))
           .select(F.col("block").alias("in_block"), "place", F.when(F.col("best"), -F.col("documents")).otherwise(F.col("documents")).alias("documents")))

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        documents = np.zeros(pairs.num_rows, np.int64)
        documents[pairs["place"].to_numpy()] = pairs["documents"].to_numpy()  # below 0: the best of its A id
        best, total = [], []
        for data in texts["links"].to_pylist():
            places, times = unpacked(data)
            best.append(int(times[documents[places] < 0].sum()))
            total.append(int((times * np.abs(documents[places])).sum()))
        return pa.table([texts["key"], *(texts[name] for name in COUNTS), pa.array(best, pa.int64()), pa.array(total, pa.int64()), texts["groups_sha256"]],
                        names=[key, *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return aligned.drop("pairs", "holders").groupBy("block").cogroup(met.groupBy("in_block")).applyInArrow(
        add_up, f"`{key}` {kind}, {', '.join(f'{name} long' for name in (*COUNTS, 'n_best', 'count_sum'))}, groups_sha256 string")
