"""The corpus pipeline from documents to tokens, on texts made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from ledgerflow.llm import bpe
from tests.llm.samples import SCHEMA, sentence


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tmp_path, empty):
    rng = random.Random(12)
    good = [sentence(rng, 120) for _ in range(300)]
    near = [text.rsplit(" ", 1)[0] + " changed" for text in good[:20]]
    garbled = [" ".join(f"{w}%%" for w in sentence(rng, 120).split()) for _ in range(20)]
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate([*good, *(t.upper() for t in good[20:40]), *near, *garbled])]
    spark.createDataFrame([] if empty else rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [] if empty else [(i, 1, 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {r["decoded"].lower() for r in bpe.decode(tokens, path).collect()}
    clean = {t.lower() for t in good}
    assert not texts & {t.lower() for t in garbled} and texts <= clean | {t.lower() for t in near}
    assert len(texts) >= (0 if empty else 290) and len(texts) <= 300
