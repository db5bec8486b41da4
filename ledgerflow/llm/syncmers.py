"""Document fingerprints of closed syncmers.

A window of a text's bytes is a closed syncmer when the smallest hash among
its inner substrings belongs to the first or the last of them.  That depends
on the window alone, so a passage yields the same anchors wherever it
stands.  The fingerprint holds the anchors with the smallest hashes and
their positions; two fingerprints are compared by the anchors that they
share in the same order.
"""

from __future__ import annotations

import functools
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame

from ledgerflow.llm.tables import map_rows, pick

# Bytes of a window and of its inner substrings (8, one machine word), and the substrings in a window.
WINDOW, INNER = 23, 8
PLACES = WINDOW - INNER + 1

# Anchors in a fingerprint at most.
ANCHORS = 96

# Odd 64-bit multipliers that spread bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def spread(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values to 64-bit values."""
    values = values * SPREAD[0]
    values ^= values >> np.uint64(29)
    values *= SPREAD[1]
    return values ^ (values >> np.uint64(32))


def anchors(text: str) -> list[tuple[int, int]]:
    """(hash, byte position) of the anchors with the smallest hashes, by position."""
    data = text.encode()
    if not data:
        return []
    if len(data) < WINDOW:
        data = data.ljust(WINDOW, b"\0")
    word = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):  # the 8 bytes from each position on, as one number
        word = word[:-width] | (word[width:] << np.uint64(8 * width))
    inner = spread(word)
    least = inner
    for width in (1, 2, 4, 8):  # the smallest of the 16 from each position on
        least = np.minimum(least[:-width], least[width:])
    at = np.flatnonzero((least == inner[:len(least)]) | (least == inner[PLACES - 1:]))
    if not len(at):
        at = np.zeros(1, np.int64)
    hashes = spread(word[at] + SPREAD[1] * word[at + INNER] + SPREAD[2] * word[at + PLACES - 1])
    order = np.argsort(hashes, kind="stable")  # the n-th occurrence of a window is an anchor of its own
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
    hashes[order] += (np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))).astype(np.uint64)
    hashes = spread(hashes) >> np.uint64(32)
    hashes, first = np.unique(hashes, return_index=True)
    return sorted(zip(hashes[:ANCHORS].tolist(), at[first[:ANCHORS]].tolist()), key=lambda a: a[1])


def fingerprint(text: str | None) -> str:
    """Anchors as ``hash@position`` in hex, by position; empty for null or empty text."""
    return " ".join(f"{h:x}@{p:x}" for h, p in anchors(text or ""))


def likeness(left: str, right: str) -> float:
    """Estimated share (0 to 1) of two texts that is common to them, in the same order.

    Only hashes below the largest that both fingerprints would hold are
    compared, so long texts and short ones are judged alike.  Equal
    fingerprints give 1, also those of two empty texts.
    """
    if left == right:
        return 1.0
    a, b = ({int(h, 16): int(p, 16) for h, p in (x.split("@") for x in side.split())} for side in (left, right))
    if not a or not b:
        return 0.0
    bound = min(max(x) if len(x) == ANCHORS else 1 << 32 for x in (a, b))
    ends: list[int] = []  # where the best chains of each length end in the right text
    for h in sorted(a.keys() & b.keys(), key=a.get):
        if h <= bound:
            at = bisect_left(ends, b[h])
            ends[at:at + 1] = [b[h]]
    return 2 * len(ends) / max(1, sum(h <= bound for x in (a, b) for h in x))


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every whole text: ``key``, ``fingerprint``.

    One row per input row; null and empty texts have an empty fingerprint,
    equal texts equal ones.  A text shorter than a window is one anchor.
    """
    source = pick(df, key=key, text=text)
    kind = {"bigint": "long"}.get(k := source.schema["key"].dataType.simpleString(), k)
    return map_rows(source, lambda columns: [[columns[0], [fingerprint(t) for t in columns[1]]]],
                    f"key {kind}, fingerprint string").withColumnRenamed("key", key)


def compare_versions(df: DataFrame, text: str, others: tuple[str, ...], keep: tuple[str, ...]) -> DataFrame:
    """Fingerprints of several texts of a row, and how alike the first is to each other one.

    Returns the columns in ``keep``, ``fingerprint`` (of ``text``), and for
    each name in ``others`` the columns ``<name>_fingerprint`` and
    ``near_<name>`` (0 to 1).  Further columns are ignored.
    """
    source = pick(df, **{f"k{i}": name for i, name in enumerate(keep)}, **{f"t{i}": name for i, name in enumerate((text, *others))})
    kinds = [{"bigint": "long"}.get(k := source.schema[f"k{i}"].dataType.simpleString(), k) for i in range(len(keep))]

    def rows(columns):
        known = functools.lru_cache(2 + 2 * len(others))(fingerprint)  # neighbouring rows often share a text
        prints = [[known(t) for t in texts] for texts in zip(*columns[len(keep):])]
        added = [[p[0] for p in prints]]
        for i in range(1, len(others) + 1):
            added += [[p[i] for p in prints], [likeness(p[0], p[i]) for p in prints]]
        yield [*columns[:len(keep)], *added]

    schema = [f"{name} {kind}" for name, kind in zip(keep, kinds)] + ["fingerprint string"]
    for name in others:
        schema += [f"{name}_fingerprint string", f"near_{name} double"]
    return map_rows(source, rows, ", ".join(schema))
