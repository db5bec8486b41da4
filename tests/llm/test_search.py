"""Ranked search against scores computed document by document.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from ledgerflow.llm import search
from tests.llm.samples import sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts: list[tuple], item: str | None) -> list[tuple]:
    found = [(key, collections.Counter(terms(text)), len(terms(text))) for key, text in texts]
    documents, length = sum(n > 0 for _, _, n in found), sum(n for _, _, n in found)
    scores = []
    for key, counts, n in found:
        score = 0
        for term in terms(item):
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in c for _, c, _ in found) + 1)))
            if counts[term]:
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * (25 + 75 * n * documents // length)))
        if score > 0:
            scores.append((-score, key is None, key))
    return [(key, -score) for score, _, key in sorted(scores)[:10]]


def test_ranking_equals_brute_force(spark, texts, docs):
    rng = random.Random(8)
    items = [(0, None), (1, ""), (2, "nothinglikethis"), (3, texts[10]), (4, "the of and it the"), (5, "É 日本 x y"), (6, texts[9]),
             *((i, sentence(rng, 12)) for i in range(7, 30)), (7, texts[11])]
    found = collections.defaultdict(list)
    for row in search.top_documents(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("item_id", "rank").collect():
        found[row["item_id"]].append((row["rank"], row["doc_id"], row["score"]))
    for key, item in items:
        if key != 7:  # two items have this key
            wanted = brute_force(list(texts.items()), item)
            assert found[key] == [(rank, doc, score) for rank, (doc, score) in enumerate(wanted, 1)]
    assert len(found[7]) == 20


def test_equal_scores_are_ranked_by_key_in_blocks_of_any_size(spark, monkeypatch):
    rng = random.Random(9)
    texts = [(i, "the same words again" if i % 3 else sentence(rng, 30)) for i in range(900)] + [(None, "the same words again")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(search, "SPLITS", 4)
    for item in ("same words", "the w17 w99 of again"):
        found = search.top_documents(rows, spark.createDataFrame([("a", item)], "item_id string, text string")).orderBy("rank").collect()
        assert [(r["doc_id"], r["score"]) for r in found] == brute_force(texts, item)


@pytest.mark.parametrize("side", ["documents", "items"])
def test_empty_tables_match_nothing(spark, docs, side):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    result = search.top_documents(none, items) if side == "documents" else search.top_documents(docs, none)
    assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.count() == 0
