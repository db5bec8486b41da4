"""Chat formatting: any known record layout to canonical turns to training text.

Conversations come in many layouts.  The nested field paths of a record that
any mapping reads, without values and types, are hashed to a fingerprint, and
the fingerprint selects a declarative mapping to canonical turns (role, text).
All of it is built-in column functions.

In the formatted text a turn is ``### role: text</turn>`` and a line break.
Backslashes and the two control strings are escaped inside texts, so a text
can hold anything, control strings included, and is read back unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "### ", "</turn>"

# Escaped strings and their codes: a backslash is always followed by its code.
TEXT_CODES = (("\\", "\\0"), (TURN, "\\1"), (END, "\\2"))
ROLE_CODES = (*TEXT_CODES, (": ", "\\3"))


def listed(path: str, role: str, text: str):
    """Mapping of a list of messages with a role and a text field."""
    def turns(record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{path}", f"array<struct<{role}:string,{text}:string>>")
        return F.transform(messages, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    return turns


def paired(*fields: tuple[str, tuple[str, ...]]):
    """Mapping of single fields: each (role, fields) is one turn of its fields that hold text."""
    def turns(record: Column) -> Column:
        def text(names: tuple[str, ...]) -> Column:
            return F.concat_ws("\n\n", *(F.nullif(F.try_variant_get(record, f"$.{n}", "string"), F.lit("")) for n in names))
        return F.array(*(F.struct(F.lit(role).alias("role"), text(names).alias("text")) for role, names in fields))
    return turns


def single(role: str, text: str):
    """Mapping of a record that is one turn."""
    def turns(record: Column) -> Column:
        return F.array(F.struct(F.try_variant_get(record, f"$.{role}", "string").alias("role"),
                                F.try_variant_get(record, f"$.{text}", "string").alias("text")))
    return turns


# An example record of each layout and its mapping.
LAYOUTS = (
    ('{"messages": [{"role": "", "content": ""}]}', listed("messages", "role", "content")),
    ('{"conversations": [{"from": "", "value": ""}]}', listed("conversations", "from", "value")),
    ('{"turns": [{"role": "", "text": ""}]}', listed("turns", "role", "text")),
    ('{"role": "", "text": ""}', single("role", "text")),
    ('{"prompt": "", "response": ""}', paired(("user", ("prompt",)), ("assistant", ("response",)))),
    ('{"prompt": "", "completion": ""}', paired(("user", ("prompt",)), ("assistant", ("completion",)))),
    ('{"instruction": "", "output": ""}', paired(("user", ("instruction",)), ("assistant", ("output",)))),
    ('{"instruction": "", "input": "", "output": ""}',
     paired(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def field_paths(example: str) -> list[tuple[str, ...]]:
    """Fields of an example record: (field,), or (list, field) for those of a list's elements."""
    return [(name, inner) if isinstance(value, list) else (name,)
            for name, value in json.loads(example).items() for inner in (value[0] if isinstance(value, list) else ("",))]


PATHS = sorted({path for example, _ in LAYOUTS for path in field_paths(example)})


def fingerprint(record: Column) -> Column:
    """Hash of the field paths in a variant value that mappings read; other fields, values and scalar types don't matter."""
    def holds(value: Column, name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant"))
        return F.coalesce(~kind.rlike("^(ARRAY|OBJECT)"), F.lit(False))

    def found(path: tuple[str, ...]) -> Column:
        if len(path) == 1:
            return holds(record, path[0])
        return F.exists(F.try_variant_get(record, f"$.{path[0]}", "array<variant>"), lambda e: holds(e, path[1]))

    return F.xxhash64(F.concat_ws(" ", *(F.when(found(path), ".".join(path)) for path in PATHS)))


def canonical_turns(record: Column) -> Column:
    """Turns (array of role and text) of a variant record; null for an unknown layout."""
    def mapped(kind: Column) -> Column:
        turns = F
        for example, mapping in LAYOUTS:
            known = F.xxhash64(F.lit(" ".join(map(".".join, sorted(field_paths(example))))))
            turns = turns.when(kind == known, mapping(record))
        return turns

    return F.transform(F.array(fingerprint(record)), mapped)[0]


def coded(text: Column, codes) -> Column:
    """Escape control strings; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, code in codes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def plain(text: Column, codes) -> Column:
    """Undo ``coded``."""
    for string, code in reversed(codes):
        text = F.replace(text, F.lit(code), F.lit(string))
    return text


def format_turns(turns: Column) -> Column:
    """Training text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN), coded(t["role"], ROLE_CODES), F.lit(": "), coded(t["text"], TEXT_CODES), F.lit(END + "\n"))), "")


def read_turns(formatted: Column) -> Column:
    """Turns of a training text, with where each turn's text starts and its length there (both in code points)."""
    pieces = F.slice(F.split(formatted, END + "\n"), F.lit(1), F.size(F.split(formatted, END + "\n")) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), ": ", 1)
        head = F.char_length(role) + len(TURN) + 2
        return F.struct(plain(role, ROLE_CODES).alias("role"), plain(F.substr(piece, head + 1), TEXT_CODES).alias("text"),
                        head.alias("head"), (F.char_length(piece) - head).alias("length"))

    return F.transform(pieces, turn)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Spans (start, length in code points) of the formatted text that training should learn: the texts of one role."""
    gap = len(END) + 1
    placed = F.aggregate(
        read_turns(formatted),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<role:string,start:int,length:int>>)").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["length"] + gap).alias("at"),
            F.concat(done["spans"], F.array(F.struct(t["role"].alias("role"), (done["at"] + t["head"]).alias("start"),
                                                     t["length"].alias("length")))).alias("spans")))
    return F.transform(F.filter(placed["spans"], lambda s: s["role"] == role), lambda s: F.struct(s["start"], s["length"]))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(spans, lambda s: plain(F.substr(formatted, s["start"] + 1, s["length"]), TEXT_CODES)), "")


def format_rows(rows: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``.  Turns are in the
    order of ``turn`` (null first; equal numbers by role, then text); null
    roles and texts count as empty, repeated rows are turns of their own,
    and a null ``conv_id`` is one conversation.  Further columns are ignored.
    Each row is a record of its own, so a conversation may be longer than a
    variant value can be.
    """
    said = rows.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    said = said.select("conv_id", "turn", F.explode(canonical_turns(F.col("record"))).alias("said"))
    turns = F.transform(F.sort_array(F.collect_list(F.struct("turn", "said.role", "said.text"))),
                        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    formatted = said.groupBy("conv_id").agg(format_turns(turns).alias("formatted"))
    return formatted.withColumn("loss_spans", loss_spans(F.col("formatted")))


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Format JSON records of mixed layouts: adds ``formatted`` and ``loss_spans``, replacing columns of that name.

    Both are null for text that is no JSON and for an unknown layout.
    """
    turns = canonical_turns(F.try_parse_json(record))
    return (records.drop("formatted", "loss_spans").withColumn("formatted", format_turns(turns))
            .withColumn("loss_spans", loss_spans(F.col("formatted"))))
