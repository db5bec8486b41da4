"""Texts and documents that the tests of corpus operators share; all made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, sentence


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Nulls, empty, odd and long texts, copies, near copies and shared lines."""
    rng = random.Random(5)
    found = [None, "", " ", "\n\n", "é 日本 😀\x00", "<|endoftext|> a  b <s>", "one two", "ONE two", "x" * 3000, sentence(rng, 4000)]
    for i in range(12):
        words = sentence(rng, 80).split()
        found += [" ".join(words), " ".join(words).upper()]
        for _ in range(4):
            words[rng.randrange(80)] = "changed"
            found.append(" ".join(words))
        found.append(f"A line that many texts share, word for word. \n{sentence(rng, 5)}\n a line that MANY texts share, word for word.")
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name clashes with those that operators add."""
    rows = [(i, t, "en" if i % 5 else None, f"s{i % 3}" if i % 7 else None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).withColumn("n_tokens", F.lit("mine")).withColumn("TEXT_", F.lit(1)).repartition(5)
