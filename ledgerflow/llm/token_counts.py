"""Token counts of texts by heap-driven byte-pair merging.

A word starts as a linked list of characters.  A heap holds the adjacent
pairs that form a piece of the vocabulary; the best-ranked pair is merged
again and again.  The count is the number of first symbols minus the merges,
plus the further bytes of characters that the vocabulary lacks.  No token
ids are made.
"""

from __future__ import annotations

import functools
import re
from heapq import heapify, heappop, heappush

import sentencepiece
from pyspark.sql import DataFrame

from ledgerflow.llm.tables import map_rows, pick

# No piece has the word mark behind another character, or a line break beside one, so merges stay inside such a word.
WORDS = re.compile("\n|▁*[^▁\n]+|▁+")

# Words longer than this are counted but not kept; the others until there are so many.
KEPT_LENGTH, KEPT_WORDS = 64, 1_000_000


class PieceCounter:
    """Counts tokens as the sentencepiece library would return them."""

    def __init__(self, path: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        if any(re.search("[^▁]▁|\n.|.\n", piece) for piece in self.ranks):
            raise ValueError(f"{path} has pieces that span words")
        self.known = {c for piece in self.ranks for c in piece}
        if not self.known <= self.ranks.keys():
            raise ValueError(f"{path} has pieces with characters that are no piece")
        self.words: dict[str, int] = {}

    def merge(self, word: str) -> int:
        """Number of tokens of one word."""
        rank_of, n = self.ranks.get, len(word)
        ends = list(range(1, n + 1))  # where the symbol that starts here ends; 0: merged into the one before
        before = list(range(-1, n))  # where the symbol to the left starts
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, left, middle, end = heappop(heap)
            if ends[left] != middle or ends[middle] != end:
                continue  # one of the two has been merged with another symbol meanwhile
            ends[left], ends[middle], before[end] = end, 0, left
            merges += 1
            if end < n and (rank := rank_of(word[left:ends[end]])) is not None:
                heappush(heap, (rank, left, end, ends[end]))
            start = before[left]
            if start >= 0 and (rank := rank_of(word[start:end])) is not None:
                heappush(heap, (rank, start, left, end))
        if not self.known.issuperset(word):
            merges -= sum(len(c.encode()) - 1 for c in word if c not in self.known)
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text, without begin or end tokens."""
        words, total = self.words, 0
        for word in WORDS.findall(self.model.normalize(text)) if text else ():
            found = words.get(word)
            if found is None:
                found = self.merge(word)
                if len(word) <= KEPT_LENGTH:
                    words[word] = found
            total += found
        if len(words) > KEPT_WORDS:
            words.clear()
        return total


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """One counter per worker process and file."""
    return PieceCounter(path)


def token_counts(df: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every whole text: ``key``, ``n_bytes`` (UTF-8), ``n_tokens``.

    One row per input row, repeated rows included; a null or empty text
    has 0 bytes and 0 tokens.  ``model`` is a sentencepiece BPE file that
    every executor can read.
    """
    def rows(columns):
        keys, texts = columns
        texts = [t or "" for t in texts]
        yield [keys, [len(t.encode()) for t in texts], [counter(model).count(t) for t in texts]]

    source = pick(df, key=key, text=text)
    kind = {"bigint": "long"}.get(k := source.schema["key"].dataType.simpleString(), k)
    return map_rows(source, rows, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
