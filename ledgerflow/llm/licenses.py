"""Licence scans with a generalised suffix automaton of licence words.

The automaton accepts every run of words that stands in any template.  A
file's words stream through it once; after each word the state tells the
longest run ending there that some template has.  Runs of several words are
chained, in the order of the template, to the span of the template that the
file covers.
"""

from __future__ import annotations

import functools
from collections import defaultdict

from pyspark.sql import DataFrame

from ledgerflow.llm.tables import map_rows, pick

# Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening notices of common licences, and their labels.
TEMPLATES = {
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "apache-2.0": "licensed under the apache license version 2.0",
    "apache-notice": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "mit": "released under the mit license",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4.0",
    "cc-by-sa": "licensed under cc by sa 4.0",
}

# Words of a run that counts, words between two runs of one span, and the share of a template that gives its label.
RUN_WORDS, GAP_WORDS, LABEL_SHARE = 3, 12, 0.8

# Bytes that part words: ASCII other than digits and letters.  Capital letters become small ones.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Lower-case (A-Z only) runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(FOLDED).split()


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # sequence: index after the state's run where it first ends there
        for number, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, 1):
                last = self.extend(last, word)
                state = last
                while state > 0:
                    self.ends[state].setdefault(number, end)
                    state = self.link[state]

    def new(self, length: int, following: dict[bytes, int], link: int, ends: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(ends)
        return len(self.next) - 1

    def extend(self, last: int, word: bytes) -> int:
        """State of the sequence read so far, one word longer."""
        if word in self.next[last]:
            there = self.next[last][word]
            return there if self.length[there] == self.length[last] + 1 else self.split(last, word)
        new, state = self.new(self.length[last] + 1, {}, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            there = self.next[state][word]
            self.link[new] = there if self.length[there] == self.length[state] + 1 else self.split(state, word)
        return new

    def split(self, state: int, word: bytes) -> int:
        """Part the runs that end at ``state`` plus ``word`` from the longer ones of the same state."""
        there = self.next[state][word]
        part = self.new(self.length[state] + 1, dict(self.next[there]), self.link[there], dict(self.ends[there]))
        self.link[there] = part
        while state >= 0 and self.next[state].get(word) == there:
            self.next[state][word] = part
            state = self.link[state]
        return part


class Scanner:
    """Finds phrases and template spans in texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.templates = [(words_of(t), label) for label, t in templates.items()]
        self.automaton = Automaton([w for w, _ in [*self.phrases, *self.templates]])
        # Phrases that may end at a state: those whose own state lies on its chain of suffixes.
        self.closing: dict[int, list[tuple[int, int]]] = defaultdict(list)
        own = {}
        for number, (words, _) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.automaton.next[state][word]
            own.setdefault(state, []).append((number, len(words)))
        for state in range(len(self.automaton.next)):
            up = state
            while up > 0:
                self.closing[state] += own.get(up, [])
                up = self.automaton.link[up]
        self.closing = {state: found for state, found in self.closing.items() if found}

    def runs(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases as (start, phrase), and longest runs as (end, length, state)."""
        following, link, length, closing = self.automaton.next, self.automaton.link, self.automaton.length, self.closing
        found, runs, state, size = [], [], 0, 0
        for at, word in enumerate(words):
            if word not in following[state]:
                if not state:
                    continue
                if size >= RUN_WORDS:
                    runs.append((at, size, state))
                while state and word not in following[state]:
                    state = link[state]
                    size = length[state]
                if word not in following[state]:
                    continue
            state = following[state][word]
            size += 1
            if state in closing:
                found += [(at + 1 - n, phrase) for phrase, n in closing[state] if n <= size]
        if size >= RUN_WORDS:
            runs.append((len(words), size, state))
        return found, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of runs as (label, first word, word after the last, covered share of the template)."""
        open_spans: dict[int, list[int]] = {}
        done = []
        for end, size, state in runs:
            for number, place in self.automaton.ends[state].items():
                template = number - len(self.phrases)
                if template < 0:
                    continue
                span = open_spans.get(template)
                if span and end - size - span[1] <= GAP_WORDS and place > span[2]:
                    span[3] += min(size, place - span[2])
                    span[1:3] = end, place
                else:
                    if span:
                        done.append((template, span))
                    open_spans[template] = [end - size, end, place, size]
        return [(self.templates[t][1], first, end, covered / len(self.templates[t][0]))
                for t, (first, end, _, covered) in sorted([*done, *open_spans.items()], key=lambda s: (s[1], s[0]))]

    def scan(self, text: str) -> list:
        """Row values of one text, in the order of ``scan_licenses``."""
        words = words_of(text)
        found, runs = self.runs(words)
        spans = self.spans(runs)
        base = {self.phrases[phrase][1] for _, phrase in found}
        labels = base | {label for label, *_, share in spans if share >= LABEL_SHARE}
        starts = [start for start, _ in found]
        return [len(words), len(found), min(starts, default=None), max(starts, default=None), sorted(base), sorted(labels),
                1.0 if found else max((share for *_, share in spans), default=0.0),
                [s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans]]


@functools.lru_cache(maxsize=4)
def scanner(phrases: tuple, templates: tuple) -> Scanner:
    """One scanner per worker process and set of templates."""
    return Scanner(dict(phrases), dict(templates))


def scan_licenses(df: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and template spans of every whole text.

    Returns ``key``, ``n_words``, ``n_base`` (places of phrases, overlaps
    included), ``first_word`` and ``last_word`` (their smallest and largest
    start, null without any), ``base_labels``, ``labels`` (arrays; the
    second has those of covered templates too), ``score`` (1 with a phrase,
    else the best covered share of a template), and the spans as
    ``span_label``, ``span_start`` and ``span_end``.  Null text counts as
    empty; repeated rows are scanned one by one.
    """
    known = tuple((PHRASES if phrases is None else phrases).items()), tuple((TEMPLATES if templates is None else templates).items())
    source = pick(df, key=key, text=text)
    kind = {"bigint": "long"}.get(k := source.schema["key"].dataType.simpleString(), k)

    def rows(columns):
        scan = scanner(*known).scan
        yield [columns[0], *zip(*(scan(t or "") for t in columns[1]))]

    return map_rows(source, rows, f"key {kind}, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels array<string>, labels array<string>, score double, span_label array<string>, "
                    "span_start array<long>, span_end array<long>").withColumnRenamed("key", key)
