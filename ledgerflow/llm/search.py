"""Ranked lexical search with range maxima over posting lists.

Documents are indexed in blocks.  A block keeps one posting list for each
term of the searched items: the documents that hold it, in order, and what
the term adds to their scores.  A sparse table over all lists answers where
a list has its maximum between any two documents.  The sum of the maxima of
an item's terms bounds the score of every document in an interval.

A search begins with the whole block.  The intervals with the highest bounds
are split at the document where one term adds most; that document is scored
and the parts on both sides are bounded again.  Intervals that can't reach
the best documents found so far are never opened.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.tables import pick, written

# A-Z to a-z; ASCII characters that are neither letters nor digits part terms.  Bytes of other characters belong to terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

# Documents and postings in a block, and intervals that a search splits at a time.
BLOCK_DOCUMENTS, BLOCK_POSTINGS, SPLITS = 4096, 1_000_000, 64

# Items that are searched together; their terms go to all tasks.
ITEM_BYTES = 32 << 20

# Saturation of repeated terms and weight of a document's length, in percent of the average one.
LENGTH_SHARE, SCALE = 75, 1_000_000_000


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items as (key, terms with counts), in lists of bounded size."""
    block, size = [], 0
    for key, text in items.toLocalIterator():
        found = Counter(terms(text))
        if found:
            block.append((key, found))
            size += sum(map(len, found)) + 64 * len(found)
        if size > ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def count_terms(rows: DataFrame, places: object) -> DataFrame:
    """For each row ``key``, ``n`` (terms with repeats), and the searched terms that it holds (``held``, ``times``)."""
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places.value.get
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lengths, held, times = [], [], []
                for text in part.column(1).to_pylist():
                    words = terms(text)
                    found = Counter(map(place, words))
                    found.pop(None, None)
                    lengths.append(len(words))
                    held.append(list(found))
                    times.append(list(found.values()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                                  pa.array(times, pa.list_(pa.int32()))], names=["key", "n", "held", "times"])

    return rows.mapInArrow(run, f"key {kind}, n long, held array<int>, times array<int>")


class Postings:
    """Posting lists of one block of documents, with a sparse table of range maxima over all lists."""

    def __init__(self, documents: int, term: np.ndarray, place: np.ndarray, added: np.ndarray):
        order = np.argsort(term * documents + place, kind="stable")
        self.documents, self.place, self.added = documents, place[order], added[order]
        self.terms, starts = np.unique(term[order], return_index=True)
        sizes = np.diff(np.append(starts, len(order)))
        self.order = np.repeat(np.arange(len(starts)), sizes) * (documents + 1) + self.place  # ascending, so lists are cut by binary search
        longest = int(sizes.max(initial=1))
        best = np.arange(len(order), dtype=np.int32)
        self.best = [best]  # [k][i]: where the next 2**k postings from i on have their maximum, the first one if there are several
        for level in range(longest.bit_length() - 1):
            left, right = best[:-(1 << level)], best[1 << level:]
            best = np.where(self.added[left] >= self.added[right], left, right)
            self.best.append(best)
        self.best = [np.pad(level, (0, len(order) - len(level))) for level in self.best]
        self.best = np.stack(self.best) if len(order) else np.zeros((1, 1), np.int32)

    def search(self, wanted: np.ndarray, repeats: np.ndarray, most: int, floor: int) -> list[tuple[int, int]]:
        """(score, place) of the best documents for terms with counts; none below the score ``floor``."""
        at = np.searchsorted(self.terms, wanted)
        here = self.terms[at.clip(max=len(self.terms) - 1)] == wanted if len(self.terms) else np.zeros(len(wanted), bool)
        at, repeats = at[here], repeats[here][:, None]
        if not len(at):
            return []
        lists = at[:, None] * (self.documents + 1)

        def bound(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Bounds of the intervals [low, high), and for each the document where one term adds most."""
            start, end = np.searchsorted(self.order, lists + low), np.searchsorted(self.order, lists + high)
            size = end - start
            level = LEVELS[size]
            a = self.best[level, np.minimum(start, len(self.place) - 1)]
            b = self.best[level, np.maximum(end - (1 << level), 0)]
            best = np.where(self.added[a] >= self.added[b], a, b)
            value = np.where(size > 0, self.added[best] * repeats, 0)
            return value.sum(axis=0), self.place[best[value.argmax(axis=0), np.arange(len(low))]]

        low, high = np.zeros(1, np.int64), np.full(1, self.documents)
        bounds, split = bound(low, high)
        found: list[tuple[int, int]] = []  # (-score, place), best first
        while len(low):
            # An interval is open if it may hold a better document than the last one found, or an equal one before it.
            last = found[-1] if len(found) == most else (-max(floor, 1), self.documents)
            open_ = (bounds > -last[0]) | ((bounds == -last[0]) & (low < last[1]))
            low, high, bounds, split = low[open_], high[open_], bounds[open_], split[open_]
            if len(low) > SPLITS:
                order = np.argpartition(-bounds, SPLITS)
                now, later = order[:SPLITS], order[SPLITS:]
            else:
                now, later = np.arange(len(low)), np.zeros(0, np.int64)
            cut = split[now]
            parts = np.concatenate([low[now], cut + 1, cut]), np.concatenate([cut, high[now], cut + 1])
            some = parts[0] < parts[1]
            new_bounds, new_split = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            if some.any():
                new_bounds[some], new_split[some] = bound(parts[0][some], parts[1][some])
            scored = slice(2 * len(now), None)  # one document alone: its bound is its score
            found = sorted([*found, *((-s, p) for s, p in zip(new_bounds[scored].tolist(), cut.tolist()) if s >= max(floor, 1))])[:most]
            rest = slice(0, 2 * len(now))
            low, high = np.append(low[later], parts[0][rest]), np.append(high[later], parts[1][rest])
            bounds, split = np.append(bounds[later], new_bounds[rest]), np.append(split[later], new_split[rest])
        return [(-score, place) for score, place in found]


LEVELS = np.array([0, *((size.bit_length() - 1) for size in range(1, BLOCK_DOCUMENTS + 2))], np.int64)


def top_documents(df: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The best documents for each item: ``item_key``, ``rank``, ``key``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term weighs more the fewer documents hold it; its
    repetitions count less and less, and less in long documents.  All of it
    is integer arithmetic but for the logarithm in the weight.  At most
    ``most`` documents with scores above 0 are ranked from 1, equal scores by
    ascending key, null last.  Null or empty texts match nothing, and items
    without matches have no rows.  Repeated rows are documents of their own,
    and so are repeated items.  Further columns are ignored.
    """
    context = df.sparkSession.sparkContext
    rows, asked = pick(df, key=key, text=text), pick(items, key=item_key, text=item_text)
    kinds = {name: source.schema["key"].dataType for name, source in (("item", asked), ("key", rows))}
    schema = f"number long, item {kinds['item'].simpleString()}, key {kinds['key'].simpleString()}, score long"
    item_type = to_arrow_type(kinds["item"])
    results, number = [], 0
    for block in item_blocks(asked):
        words = sorted({term for _, found in block for term in found})
        places = {term: i for i, term in enumerate(words)}
        sent = context.broadcast(places)
        index = written(count_terms(rows, sent), "item-terms")
        total = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        documents, length = total["documents"], total["terms"] or 0
        weights = np.zeros(len(words), np.int64)
        for term, holders in index.select(F.explode("held").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        searched = context.broadcast((weights, [
            (number + i, item, np.array([places[t] for t in found]), np.array(list(found.values()))) for i, (item, found) in enumerate(block)]))
        number += len(block)

        def search(batches: Iterator[pa.RecordBatch], searched=searched, documents=documents, length=length) -> Iterator[pa.RecordBatch]:
            weights, wanted = searched.value
            floors: dict[int, list[int]] = {}  # best scores of each item so far in this task
            for part in index_blocks(batches):
                part = part.take(pc.sort_indices(part, [("key", "ascending")]))
                held, times = (part.column(name).flatten().to_numpy() for name in ("held", "times"))
                place = np.repeat(np.arange(part.num_rows), part.column("held").value_lengths().to_numpy())
                rare = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // max(length, 1) for n in part.column("n").to_pylist()], np.int64)
                times = times.astype(np.int64)
                postings = Postings(part.num_rows, held.astype(np.int64), place, weights[held] * (SCALE * times // (1000 * times + 8 * rare[place])))
                numbers, keys, scores, chosen = [], [], [], []
                for i, item, terms_, repeats in wanted:
                    best = floors.get(i, [])
                    for score, at in postings.search(terms_, repeats, most, best[-1] if len(best) == most else 1):
                        numbers.append(i)
                        keys.append(item)
                        scores.append(score)
                        chosen.append(at)
                        best = sorted([*best, score], reverse=True)[:most]
                    floors[i] = best
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(keys, item_type), part.column("key").take(pa.array(chosen, pa.int64())),
                                                  pa.array(scores, pa.int64())], names=["number", "item", "key", "score"])

        results.append(written(index.mapInArrow(search, schema), "item-candidates"))
        for variable in (sent, searched):
            variable.unpersist()
    if not results:
        results = [df.sparkSession.createDataFrame([], schema)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    by_score = Window.partitionBy("number").orderBy(F.desc("score"), F.col("key").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)
            .select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"))


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in parts of bounded size."""
    waiting, rows, postings = [], 0, 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            waiting.append(part)
            rows += part.num_rows
            postings += len(part.column(2).flatten())
            if rows + 256 > BLOCK_DOCUMENTS or postings > BLOCK_POSTINGS:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, rows, postings = [], 0, 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
