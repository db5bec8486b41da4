"""Token alignment against one that decodes the tokens of whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os

import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.bpe import byte_letters
from tests.llm.samples import by_id

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

ODD = ["héé 😀 x", "a  b", " a", "a ", "  ", "x\n\ny \n z\t", "<|endoftext|> <s> </s>", "one ▁ two", "① ﬁ 日本語", "\x00 a", "é a b 　 c", "ab " * 3000 + "é" * 500]


def groups_of(text: str, byte_level: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    letters = byte_letters()
    a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not text or {b"".join(t for _, t in side) for side in (a, b)} != {f" {text}".encode()}:
        return []
    ends = []
    for side in (a, b):
        at, found = 0, {}
        for i, token in side:
            at += len(token)
            found[at] = i
        ends.append(found)
    groups, before = [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(tuple([i for at, i in side.items() if before < at <= cut] for side in ends))
        before = cut
    return groups


def test_alignment_equals_decoded_whole_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", 20)
    texts = texts | dict(enumerate(ODD, len(texts)))
    byte_level, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    groups = {i: groups_of(text or "", byte_level, pieces) for i, text in texts.items()}
    links = {i: [(a, b) for g in found for a in g[0] for b in g[1]] for i, found in groups.items()}
    holders = collections.Counter(pair for found in links.values() for pair in set(found))
    most = collections.defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, block int").repartition(3)
    found = by_id(alignment.align_tokenizers(rows, BYTES, PIECES))
    assert len(found) == len(texts)
    for i in texts:
        told = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[i])
        assert tuple(found[i]) == (
            i, sum(len(g[0]) for g in groups[i]), sum(len(g[1]) for g in groups[i]), len(groups[i]), len(links[i]),
            sum(holders[pair] == most[pair[0]] for pair in links[i]), sum(holders[pair] for pair in links[i]),
            hashlib.sha256(told.encode()).hexdigest() if groups[i] else ""), repr(texts[i])[:80]


def test_repeated_rows_stay_and_empty_tables_give_empty_results(spark):
    schema = "doc_id long, text string"
    twice = alignment.align_tokenizers(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema), BYTES, PIECES).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in twice) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
    assert alignment.align_tokenizers(spark.createDataFrame([], schema), BYTES, PIECES).count() == 0
