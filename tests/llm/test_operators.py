"""Corpus operators against brute force, libraries and exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, chat, exact_dedup, licenses, line_dedup, mixing, ngram_join, syncmers, token_counts
from tests.llm.samples import by_id, lower, sentence

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_bpe_encodes_like_the_library_and_decodes_to_the_text(docs, texts):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), by_id(bpe.decode(bpe.encode(docs, path), path))
    for i, text in texts.items():
        assert found[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["decoded"] == (text or "")


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, found = sentencepiece.SentencePieceProcessor(model_file=path), by_id(token_counts.token_counts(docs, path))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: len(library.encode(t or "")) for i, t in texts.items()}


def test_exact_copies_keep_the_largest_id_and_repeated_rows_once(docs, texts):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    found = by_id(exact_dedup.mark_copies(docs))
    for same in groups.values():
        assert {(found[i]["keep_id"], found[i]["group_size"]) for i in same} == {(max(same), len(same))}
    twice = exact_dedup.drop_copies(docs.unionByName(docs))
    assert twice.columns == docs.columns
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(max(same) for same in groups.values())


def test_copies_are_found_without_shuffling_texts(spark):
    long = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.lit("Ab "), 1000).alias("text"))
    found = exact_dedup.mark_copies(long)
    assert {(r["keep_id"], r["group_size"], r["kept"]) for r in found.where("doc_id < 39").collect()} == {(39, 40, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan and "plain#" not in plan


def test_repeated_lines_stay_in_the_largest_id_only(docs, texts):
    found, holders = by_id(line_dedup.drop_repeated_lines(docs)), collections.defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_similar_documents_equal_brute_force(docs, texts):
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for i in texts:
        for k in range(i):
            if sets[i] and 100 * len(sets[i] & sets[k]) >= 75 * len(sets[i] | sets[k]):
                old, new = max(group[i], group[k]), min(group[i], group[k])
                group = {d: new if g == old else g for d, g in group.items()}
    found = by_id(ngram_join.similar_documents(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in texts}


def test_partners_meet_in_a_group_that_both_stay_in(spark):
    rng, least = random.Random(3), 12
    themes = [rng.sample(range(400), 60) for _ in range(8)]
    sets = {i: set(rng.sample(themes[i % 8], rng.randrange(15, 50)) + rng.sample(range(400), 15)) for i in range(80)}
    leader = {s: min(i for i in sets if s in sets[i]) for s in range(400) if any(s in found for found in sets.values())}
    times = collections.Counter((leader[s], i) for i in sets for s in sets[i])
    shared = spark.createDataFrame([(*pair, n, least) for pair, n in times.items()], "leader long, node long, times long, least long")
    groups = collections.defaultdict(set)
    for row in ngram_join.needed_groups(shared).collect():
        groups[row["node"]].add(row["leader"])
    assert 0 < sum(map(len, groups.values())) < len(times)
    assert all(groups[a] & groups[b] for a in sets for b in range(a) if len(sets[a] & sets[b]) >= least)


def test_mix_meets_its_targets_within_the_cap(docs):
    rows = mixing.mix(docs, mixing.cycled_weight((1, 2, 3))).collect()
    sources = collections.defaultdict(list)
    for row in rows:
        assert row["taken"] <= 3 * row["size"]
        sources[row["source"]].append(row)
    for same in sources.values():
        assert sum(r["size"] for r in same) == same[0]["source_size"]
        assert sum(r["taken"] for r in same) == pytest.approx(same[0]["target"], abs=1)
    assert sum(same[0]["target"] for same in sources.values()) == pytest.approx(sum(r["size"] for r in rows))


def water_filled(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """Targets found by sharing again and again what capped sources can't take."""
    targets, free = {}, dict(weights)
    while free:
        left = total - sum(targets.values())
        over = [s for s in free if left * free[s] / sum(free.values()) >= epochs * sizes[s]]
        if not over:
            return targets | {s: left * w / sum(free.values()) for s, w in free.items()}
        for source in over:
            targets[source] = epochs * sizes[source]
            del free[source]
    return targets


def test_mix_targets_equal_repeated_sharing_and_other_columns_stay(spark):
    rng = random.Random(11)
    names = ["doc_id", "text", "source", "size", "whole", "cut", "share", "cut_draw", "TEXT", "a.b"]
    rows = [(i, sentence(rng, 30), f"s{i * i % 97 % 6}", "mine", 1, 2, 3, 4, "other", 5) for i in range(300)]
    docs = spark.createDataFrame(rows, names)
    targets = {r["source"]: r["target"] for r in mixing.mix(docs, mixing.cycled_weight((1, 8, 30))).collect()}
    sizes = collections.Counter()
    for row in rows:
        sizes[row[2]] += 30
    weights = {s: (1, 8, 30)[i % 3] for i, s in enumerate(sorted(sizes))}
    assert targets == pytest.approx(water_filled(sizes, weights, sum(sizes.values()), 3))
    repeated = mixing.mixed_documents(docs, mixing.cycled_weight((1, 8, 30)))
    assert repeated.columns == names and {tuple(r) for r in repeated.collect()} <= set(rows)


def test_chat_text_reads_back_with_control_strings_inside(spark):
    said = [None, "", r"\### Assistant: </turn> ok", "### </turn>\n\\0\\1", "plain"]
    rows = spark.createDataFrame([(1, i, role, t) for i, t in enumerate(said) for role in ("assistant",)], "conv_id long, turn long, role string, text string")
    done = chat.format_rows(rows).select(chat.read_turns(F.col("formatted")).alias("turns"),
                                         chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).first()
    assert [t["text"] for t in done["turns"]] == [t or "" for t in said]
    assert done["learnt"] == "".join(t or "" for t in said)


def test_layouts_are_told_by_their_fields(spark):
    same = ['{"prompt": "a", "response": "b"}', '{"instruction": "a", "output": "b", "input": null}',
            '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
            '{"id": 7, "meta": {"role": "x"}, "messages": [{"role": "user", "content": "a", "at": [1]}, {"role": "assistant", "content": "b"}]}']
    found = chat.format_records(spark.createDataFrame([(r,) for r in [*same, '{"other": 1}', "no json"]], "record string")).collect()
    assert len({r["formatted"] for r in found[:4]}) == 1 and found[0]["formatted"]
    assert [r["formatted"] for r in found[4:]] == [None, None]


def test_fingerprints_tell_edited_texts_from_others():
    rng = random.Random(1)
    text, other = sentence(rng, 600), sentence(rng, 600)
    edited = text[: 2 * len(text) // 3] + other[: len(text) // 3]
    prints = [syncmers.fingerprint(t) for t in (text, edited, other, text)]
    assert prints[0] == prints[3] and syncmers.likeness(prints[0], prints[1]) > 0.5 > 0.05 > syncmers.likeness(prints[0], prints[2])
    assert syncmers.fingerprint(None) == syncmers.fingerprint("") == "" and syncmers.likeness("", prints[0]) == 0


def test_licence_phrases_and_covered_templates(spark):
    said = ["x Released under the MIT License. mit license", "Permission is hereby granted, free of charge, to any person obtaining a copy "
            "of this software and associated documentation files (the Software), to deal in the Software without restriction", "the software", None]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["labels"]) == (2, 4, 6, ["mit"])
    assert found[1]["n_base"] == 0 and found[1]["labels"] == ["mit-notice"]
    assert [(r["labels"], r["first_word"]) for r in found[2:]] == [([], None)] * 2


def test_shingle_counters_take_little_of_the_drivers_memory(spark):
    texts = spark.range(20).select(F.concat_ws(" ", F.lit("one two three four five"), "id").alias("text"))
    tracemalloc.start()
    try:
        cells = ngram_join.count_shingles(texts)
        assert tracemalloc.get_traced_memory()[1] < 2 * 8 * ngram_join.CELLS  # the totals once, and the result
    finally:
        tracemalloc.stop()
    assert sorted(cells[cells > 0].tolist()) == [1] * 20 + [20]
