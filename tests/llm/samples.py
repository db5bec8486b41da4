"""Made-up texts for the tests of corpus operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "it"]) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(words))


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
