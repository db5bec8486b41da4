"""Quality rules against counts made in plain Python, and their verdicts on made-up texts."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from ledgerflow.llm import rule_votes
from tests.llm.samples import SCHEMA, by_id, sentence


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark, texts):
    rng = random.Random(6)
    odd = ["a b c d e f g h " * 3, "a " * 40, "x\n x\nx\n\n\n", "# 😀 <b>| $", "one\x0btwo\x0cthree\r\nfour",
           *(" ".join(rng.choice("ab") for _ in range(60)) for _ in range(20))]
    texts = texts | dict(enumerate(odd, len(texts)))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("words", F.lit("mine")).withColumn("KEY", F.lit(1))
    found = by_id(rule_votes.judge_texts(rows))
    for i, text in texts.items():
        wanted = counts(text)
        assert tuple(found[i])[1:6] == wanted
        assert found[i]["base_failed"] == (wanted[0] < 20 or 100 * wanted[4] > 30 * wanted[0])
        assert not (found[i]["base_failed"] and found[i]["kept"])


def test_texts_with_several_faults_go_and_others_stay(spark):
    rng = random.Random(7)
    good = [sentence(rng, 12).capitalize() + "." for _ in range(3000)]
    kinds = {"good": [" ".join(good[i:i + 10]) for i in range(0, 3000, 10)],
             "symbols": [" ".join(f"{w}%%" for w in sentence(rng, 100).split()) for _ in range(20)],
             "shouted": [" ".join(f"{w.upper()}!!" for w in sentence(rng, 100).split()) for _ in range(20)],
             "one fault": [f"{' '.join(good[i:i + 10])}\n{'Same line. ' * 2}\n{'Same line. ' * 2}" for i in range(20)]}
    rows = [(i, text, "en", kind) for i, (kind, text) in enumerate((kind, text) for kind, found in kinds.items() for text in found)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = collections.Counter(r["source"] for r in rule_votes.judge_texts(docs).where("kept").join(docs, "doc_id").collect())
    assert kept == {"good": 300, "one fault": 20}


def test_tables_without_texts_have_no_verdicts(spark):
    assert rule_votes.judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    only = rule_votes.judge_texts(spark.createDataFrame([(None, None, None, None)] * 2, SCHEMA)).collect()
    assert [(r["doc_id"], r["n_words"], r["kept"]) for r in only] == [(None, 0, False)] * 2
