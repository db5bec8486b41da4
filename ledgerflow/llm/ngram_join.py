"""Near-duplicate documents: an exact Jaccard join with adaptive prefixes.

A document is the set of its runs of five words (shingles).  All sets are
ordered the same way, rare shingles first.  If two sets are alike enough,
their prefixes must share shingles: prefixes that are one longer share one
more.  So each document picks its prefix by the candidates that it would
bring: common shingles make it longer, and more of them must then be shared
before two sets are compared in full.

Shingles found in the prefixes of several different sets bring those sets
together in groups.  A group only needs links that connect what is not yet
connected, so a large group of near copies costs little more than its size,
and groups are cut into tiles of bounded size that work on their own.  A set
leaves the groups in which it has so little in common with the others that
any partner must also meet it elsewhere.
Connected components over the links of all groups give the result.  No
candidate, shingle or pair is dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import add_columns, map_rows, pick, rows_with_keys, written
from ledgerflow.operators.graph import connected_components

# Words of a shingle, and the least Jaccard similarity of a link in percent.
SHINGLE_WORDS, LEAST_SHARE = 5, 75

# Shingles that two prefixes must share: at least so many, and one for so many of the set; and the steps of lengthening.
LEAST_MATCHES, SET_PER_MATCH, STEPS = 4, 24, 24

# Counters that estimate how common a shingle is.  Too few of them only make prefixes less selective.
CELLS, CELL_RANGE = 1 << 22, 1 << 17

# Sets in one tile of a group.
TILE = 512

# Odd multipliers: the base of the rolling hash, its inverse modulo 2**64, and two that spread bits.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.r_[found, found * np.uint64(pow(base, len(found), 1 << 64))]
    return found


RISING, FALLING = powers(BASE, 1 << 16), powers(INVERSE, 1 << 16)
LETTERS = (np.arange(1, 257, dtype=np.uint64) * SPREAD[0]) ^ (np.arange(1, 257, dtype=np.uint64) * SPREAD[1] >> np.uint64(17))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; of all words if there are fewer."""
    global RISING, FALLING
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    if len(data) > len(RISING):
        RISING, FALLING = powers(BASE, len(data)), powers(INVERSE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * RISING[:len(data)], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    run = min(SHINGLE_WORDS, len(starts))
    starts, ends = starts[:len(starts) - run + 1], ends[run - 1:]
    hashes = (sums[ends] - sums[starts]) * FALLING[starts] + (ends - starts).astype(np.uint64)
    hashes ^= hashes >> np.uint64(31)
    hashes *= SPREAD[0]
    hashes ^= hashes >> np.uint64(29)
    hashes *= SPREAD[1]
    return np.unique(hashes ^ (hashes >> np.uint64(32)))


def needed(size: int) -> int:
    """Shingles that a set of this size must share with another one to be linked."""
    return -(-LEAST_SHARE * size // 100)


def least_matches(size: int) -> int:
    """Shingles that the prefix of a set of this size must share at least."""
    return min(max(LEAST_MATCHES, size // SET_PER_MATCH), needed(size))


def prefix(shingle_set: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, int]:
    """The sorted prefix of a set, and how many shingles of it another prefix must share.

    The expected candidates are at most the places of the prefix's shingles
    in other documents, divided by the matches asked for.
    """
    if not len(shingle_set):
        return shingle_set, 0
    common = cells[(shingle_set % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((shingle_set, common))
    need = needed(len(shingle_set))
    least = least_matches(len(shingle_set))
    matches = np.arange(least, min(least + STEPS, need) + 1)
    lengths = len(shingle_set) - need + matches
    candidates = np.cumsum(common[order], dtype=np.int64)[lengths - 1] / matches
    best = np.argmin(lengths + 4 * candidates)
    return np.sort(shingle_set[order[:lengths[best]]]), int(matches[best])


def count_shingles(texts: DataFrame) -> np.ndarray:
    """Estimated number of documents per shingle, from counters that shingles share by hash.

    What a counter holds on average is taken off, so rare shingles have 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                found = [shingles(text) for text in batch.column(0).slice(start, 1024).to_pylist()]
                cells += np.bincount((np.concatenate(found) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).astype(np.uint32)
        for at in range(0, CELLS, CELL_RANGE):
            if cells[at:at + CELL_RANGE].any():
                yield pa.RecordBatch.from_pydict({"at": [at], "cells": [pa.compress(cells[at:at + CELL_RANGE].tobytes(), "zstd", asbytes=True)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, cells in zip(*(column.to_pylist() for column in batch.columns)):
                sums[at] = sums.get(at, 0) + np.frombuffer(pa.decompress(cells, 4 * CELL_RANGE, "zstd", asbytes=True), np.uint32).astype(np.int64)
        for at, cells in sums.items():
            yield pa.RecordBatch.from_pydict({"at": [at], "cells": [cells.tobytes()]})

    total = np.zeros(CELLS, np.int64)
    counted = texts.mapInArrow(count, "at long, cells binary").repartition("at").mapInArrow(add, "at long, cells binary")
    for row in counted.toLocalIterator():  # together 32 MB, whatever the number of documents
        total[row["at"]:row["at"] + CELL_RANGE] = np.frombuffer(row["cells"], np.int64)
    total -= int(total.mean())  # in place, as this is the driver's memory
    return total.clip(0, (1 << 31) - 1, out=total).astype(np.int32)


def set_id(shingle_set: np.ndarray) -> int | None:
    """64-bit id of a set; none for the empty one."""
    return xxhash.xxh3_64_intdigest(shingle_set.tobytes()) - (1 << 63) if len(shingle_set) else None


def shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and set: those of shingles that several sets have, each with the first of these sets.

    The first row of the last shingle is carried over to the next batch, so it may be returned again.
    """
    carried = None
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if carried:
            columns = [np.r_[first, column] for first, column in zip(carried, columns)]
        shingle, node, least = columns
        if not len(shingle):
            continue
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        sizes = np.diff(np.r_[starts, len(shingle)])
        first = np.repeat(node[starts], sizes)
        shared = np.repeat(np.logical_or.reduceat(node != first, starts), sizes)
        shared &= (node != first) | np.isin(np.arange(len(node)), starts)
        yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in (first, node, least)], names=["leader", "node", "least"])
        carried = [column[starts[-1]] for column in columns]


def needed_groups(shared: DataFrame) -> DataFrame:
    """The groups that each set must stay in to meet every partner: ``leader``, ``node``.

    ``shared`` has the shingles that a set brings to a group (``times``) and
    the fewest that it shares with any partner (``least``).  A set leaves its
    weakest groups as long as they hold less than half of ``least`` together.
    Two partners then leave less than they share, so one group keeps both.
    """
    alone = F.col("node") == F.col("leader")
    partners = shared.where(~alone).groupBy(F.col("leader").alias("of")).agg(F.max("times").alias("most"))
    common = shared.join(partners, F.col("leader") == F.col("of")).withColumn("times", F.when(alone, F.col("most")).otherwise(F.col("times")))
    groups_of_set = Window.partitionBy("node")
    weakest_first = groups_of_set.orderBy("times", "leader").rowsBetween(Window.unboundedPreceding, 0)
    return (common.select("leader", "node", "least", F.sum("times").over(groups_of_set).alias("all"), F.sum("times").over(weakest_first).alias("left"))
            .where("all >= least and 2 * left >= least").select("leader", "node"))


def links(sets: list[np.ndarray], cells: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets of a group that are connected by similar pairs.

    Takes one set after another, from the smallest component, and compares it
    with all sets outside its component that have not had their turn.
    """
    prefixes, matches = zip(*(prefix(s, cells) for s in sets))
    matches, sizes = np.array(matches), np.array([len(s) for s in sets])
    joined, starts = np.concatenate(prefixes), np.cumsum([0, *map(len, prefixes)])[:-1]
    component, waiting, found = np.arange(len(sets)), np.ones(len(sets), bool), []
    while len(np.unique(component[waiting])) > 1:
        members = np.bincount(component, minlength=len(sets))
        one = min(np.flatnonzero(waiting), key=lambda i: members[component[i]])
        waiting[one] = False
        at = np.searchsorted(prefixes[one], joined).clip(max=len(prefixes[one]) - 1)
        shared = np.add.reduceat(prefixes[one][at] == joined, starts, dtype=np.int64)
        alike = np.minimum(sizes, sizes[one]) * 100 >= LEAST_SHARE * np.maximum(sizes, sizes[one])
        for other in np.flatnonzero(waiting & alike & (shared >= np.minimum(matches, matches[one]))):
            if component[other] != component[one]:
                both = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * both >= LEAST_SHARE * (sizes[one] + sizes[other] - both):
                    found.append((one, other))
                    component[component == component[other]] = component[one]
    return found


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents: ``key``, ``n_shingles``, ``component_id``.

    Words are parted by white space, A-Z lower-cased.  A document's set holds
    its distinct runs of five words, or all its words as one run if there
    are fewer.  Two documents are linked when at least 75 % of the shingles
    of both are common to both; ``component_id`` is the smallest key
    reachable by links, the document's own included.  Documents without
    words (null or empty text) are linked with nothing.  One row per input
    row; repeated rows are copies of each other.  Further columns are ignored.

    Equal sets are recognised by a 64-bit hash.
    """
    context = df.sparkSession.sparkContext
    rows = pick(df, key=key, text=text)
    cells = context.broadcast(count_shingles(rows.select("text")))

    def describe(texts: list) -> list[list]:
        found = [shingles(t) for t in texts]
        return [[set_id(s) for s in found], [len(s) for s in found]]

    documents = written(add_columns(rows, "text", describe, "node long,n_shingles long").drop("text"), "shingle-sets")

    def place(columns):
        nodes, least, tokens = [], [], []
        for value in columns[0]:
            shingle_set = shingles(value)
            if len(shingle_set):
                chosen, matches = prefix(shingle_set, cells.value)
                nodes.append(set_id(shingle_set))
                # What any partner may ask for: it can be smaller by the least share.
                least.append(least_matches(needed(len(shingle_set))))
                tokens.append(chosen.view(np.int64))
        yield [nodes, least, tokens]

    places = map_rows(rows.select("text"), place, "node long, least long, shingles array<long>")
    places = places.select(F.explode("shingles").alias("shingle"), "node", "least").repartition("shingle")
    shared = (places.sortWithinPartitions("shingle", "node").mapInArrow(shared_places, "leader long, node long, least long")
              .groupBy("leader", "node").agg(F.count("*").alias("times"), F.min("least").alias("least")))
    shared = written(shared, "shared-shingles")
    groups = written(needed_groups(shared), "groups")
    parts = groups.groupBy(F.col("leader").alias("of")).agg(F.count("*").alias("size")).where("size > 1").select(
        "of", F.ceil(F.col("size") / (TILE // 2)).alias("parts"))
    groups = written(groups.join(parts, F.col("leader") == F.col("of")).select("leader", "node", "parts"), "tiled-groups")

    # One document for each set in a group, and its shingles.
    wanted = groups.select(F.col("node").alias("wanted")).distinct()
    sources = written(documents.join(wanted, F.col("node") == F.col("wanted"), "left_semi")
                      .groupBy("node").agg(F.min("key").alias("source")).select("source").distinct(), "group-sources")

    def as_sets(columns):
        found = [shingles(t) for t in columns[0]]
        yield [[set_id(s) for s in found], [s.tobytes() for s in found]]

    texts = rows_with_keys(rows, "key", sources).select("text")
    sets = map_rows(texts, as_sets, "owner long, shingles binary").dropDuplicates(["owner"])

    # Tiles of a group: every two parts of it meet in one of them.
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = (groups.select("leader", "node", part.alias("part"), other.alias("other"))
             .select("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node"))
    tiles = tiles.join(sets, F.col("node") == F.col("owner")).select("leader", "low", "high", "node", "shingles")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(members: list[tuple[int, bytes]]) -> pa.RecordBatch:
            found = links([np.frombuffer(s, np.uint64) for _, s in members], cells.value) if len(members) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([members[pair[i]][0] for pair in found], pa.int64()) for i in (0, 1)],
                                              names=["node", "item"])

        tile, members = None, []
        for batch in batches:
            for *here, node, data in zip(*(column.to_pylist() for column in batch.columns)):
                if here != tile:
                    yield linked(members)
                    tile, members = here, []
                members.append((node, data))
        yield linked(members)

    found = written(tiles.repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high")
                    .mapInArrow(connect, "node long, item long"), "links")
    cells.destroy()
    ends = found.unionByName(found.select(F.col("item").alias("node"), "item"))
    labels = connected_components(ends.select("node"), ends, "node", "item").select(F.col("node").alias("member"), "group_id")
    grouped = written(documents.join(labels, F.col("node") == F.col("member"), "left")
                      .select("key", "n_shingles", F.coalesce("group_id", "node").alias("component")), "components")
    first = written(grouped.where("component is not null").groupBy(F.col("component").alias("of"))
                    .agg(F.min("key").alias("first"), F.count("*").alias("size")).where("size > 1"), "component-ids")
    return (grouped.join(first, F.col("component") == F.col("of"), "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id")))


def drop_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``df``: the one with the smallest key.

    Of rows repeated with that key all stay; they are for exact de-duplication.
    """
    kept = similar_documents(df, key, text).where(F.col(key).eqNullSafe(F.col("component_id"))).select(key)
    return rows_with_keys(df, key, written(kept, "kept-documents"))
