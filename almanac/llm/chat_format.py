"""One chat template for conversations that arrive in different layouts.

Data sets store conversations as rows of turns, lists of messages, or pairs of
a prompt and an answer.  A layout is known by its fingerprint, a hash of its
nested field paths, and comes with an expression that makes canonical turns of
a record.  If all fields of a table together have a known fingerprint, every
row follows that layout.  If not, the table mixes layouts, as tables do that
are read from several data sets at once, and the fields that a row fills
decide for the row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|n|>"


def one_turn_each(**fields: str) -> str:
    """One turn for each role, with the text of its field."""
    return "array(" + ", ".join(f"struct('{role}' AS role, {field} AS text)" for role, field in fields.items()) + ")"


#: Field paths of each layout, and the SQL expression of its turns.
LAYOUTS: dict[tuple[str, ...], str] = {
    ("role", "text"): "array(struct(role, text))",
    ("role", "content"): "array(struct(role, content AS text))",
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): """transform(conversations, m -> struct(
        CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))""",
    ("prompt", "completion"): one_turn_each(user="prompt", assistant="completion"),
    ("prompt", "response"): one_turn_each(user="prompt", assistant="response"),
    ("system", "prompt", "response"): one_turn_each(system="system", user="prompt", assistant="response"),
    ("instruction", "output"): one_turn_each(user="instruction", assistant="output"),
    ("instruction", "input", "output"): one_turn_each(
        user="concat_ws('\\n\\n', instruction, nullif(input, ''))", assistant="output"),
}

TURNS = "array<struct<role: string, text: string>>"


def field_paths(name: str, kind: DataType) -> list[str]:
    """Paths of the values within a column: ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    if isinstance(kind, StructType):
        return sorted(path for field in kind for path in field_paths(f"{name}.{field.name}", field.dataType))
    return [name]


def fingerprint(paths: Sequence[str]) -> str:
    return hashlib.md5(",".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(records: DataFrame, layouts: Mapping[tuple[str, ...], str] = LAYOUTS) -> DataFrame:
    """Add ``turns``, a list of (role, text), to every record.

    Columns whose paths belong to no layout play no part.  A record of unknown
    layout has null turns.
    """
    known = {path for paths in layouts for path in paths}
    columns = {field.name: paths for field in records.drop("turns").schema
               if set(paths := field_paths(field.name, field.dataType)) & known}
    usable = {fingerprint(paths): turns for paths, turns in layouts.items()
              if set(paths) <= {path for found in columns.values() for path in found}}
    whole = fingerprint([path for paths in columns.values() for path in paths])
    if whole in usable:
        turns = F.expr(usable[whole])
    else:
        filled = F.array_join(F.array_sort(F.flatten(F.array(*[
            F.when(F.col(f"`{name}`").isNotNull(), F.array(*map(F.lit, paths))).otherwise(F.array().cast("array<string>"))
            for name, paths in columns.items()]))), ",") if columns else F.lit("")
        turns = F.lit(None)
        for known_print, mapping in usable.items():
            turns = F.when(F.md5(filled) == known_print, F.expr(mapping).cast(TURNS)).otherwise(turns)
    return records.withColumn("turns", turns.cast(TURNS))


def escape(text: Column) -> Column:
    """Lengthen every ``<|`` by a bar, so that no control string is left."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(records: DataFrame, key: str, order: str | None = None,
                 layouts: Mapping[tuple[str, ...], str] = LAYOUTS) -> DataFrame:
    """(key, segments): every conversation in the template, as a list of (text, loss).

    The segments' texts, joined, are the formatted conversation.  ``loss`` marks
    what a model learns to write: the texts of assistant turns, without marks.
    With ``order``, the records of one ``key`` are parts of one conversation in
    that order, ties by content; without it, each record is a conversation.

    Control strings within texts and roles are escaped; ``read_turns`` gives
    back what was put in.  Null texts and roles are empty, repeated rows are
    repeated turns, null keys are a key like any other, null orders come
    first, and a conversation of unknown layout has null segments.  Other
    columns are left out.
    """
    turns = canonical_turns(records, layouts)
    if order is None:
        turns = turns.select(key, "turns")
    else:
        parts = F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "turns")))
        turns = turns.groupBy(key).agg(F.flatten(F.transform(parts, lambda part: part["turns"])).alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(NEWLINE))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), turn["role"].eqNullSafe("assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return turns.select(key, F.flatten(F.transform("turns", segments)).alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The list of (role, text) that a formatted conversation was made of."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
                        unescape(text).alias("text"))
    parts = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_report(turn_rows: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted text gives back.

    ``turn_rows`` has one row per turn: conv_id, turn, role, text.  The digests
    cover all turns (role, line end, text, line end) and the text under the
    loss mask.
    """
    formatted = (format_chats(turn_rows.select("conv_id", "turn", "role", "text"), "conv_id", "turn")
                 .select("conv_id", "segments", joined(F.col("segments")).alias("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                             learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
