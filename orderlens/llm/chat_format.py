"""Chat records of many layouts, written in one template with a mask for the loss.

A record's layout is recognised by the hash of its nested field paths, which
selects a declared mapping to turns of role and text.  A new layout needs one
more entry in ``LAYOUTS`` and no code.  Records may be JSON texts or rows of a table
in which each record fills the columns of its own layout.

In the template every turn reads ``<|turn|>role<|text|>text<|end|>``.  Control
strings inside texts, those of other common templates included, get a backslash
after their first character, and one more for each that they already have, so
that :func:`read_turns` restores every text exactly.  All steps are Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow the first character of a control string.
CONTROL = r"(\||/?s>|/?INST\]|<?/?SYS>)"
TURNS = "array<struct<role: string, text: string>>"

#: Layouts by their fields in alphabetical order.  A mapping names the list of
#: messages with its role and text fields, or the fields of each turn in order.
LAYOUTS: dict[str, dict] = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": {"list": "messages", "role": "role", "text": "content"},
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": {"list": "conversations", "role": "from", "text": "value"},
    "OBJECT<prompt, response>": {"turns": [("user", ["prompt"]), ("assistant", ["response"])]},
    "OBJECT<completion, prompt>": {"turns": [("user", ["prompt"]), ("assistant", ["completion"])]},
    "OBJECT<prompt, response, system>": {"turns": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]},
    "OBJECT<instruction, output>": {"turns": [("user", ["instruction"]), ("assistant", ["output"])]},
    "OBJECT<input, instruction, output>": {"turns": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    "OBJECT<answer, question>": {"turns": [("user", ["question"]), ("assistant", ["answer"])]},
}
#: Names of the same role in different layouts.
ROLES = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z_]+(\([0-9,]+\))?", ""))


def _turns(field_of: Callable[[str, str], Column], layout: dict) -> Column:
    """Turns by a mapping; ``field_of`` reads a field of the record by its name and type."""
    text = lambda value: F.coalesce(value, F.lit(""))
    if "list" in layout:
        role, content = layout["role"], layout["text"]
        found = field_of(layout["list"], f"array<struct<`{role}`: string, `{content}`: string>>")
        named = lambda x: F.coalesce(F.element_at(F.create_map(*[F.lit(s) for pair in ROLES.items() for s in pair]), x), x) if role == "from" else x
        return F.transform(found, lambda x: F.struct(text(named(x[role])).alias("role"), text(x[content]).alias("text")))
    field = lambda name: F.nullif(text(field_of(name, "string")), F.lit(""))
    return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *map(field, names)).alias("text")) for role, names in layout["turns"]])


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``turns``, an array of role and text, in place of their JSON text.

    Rows that are missing, no JSON or of no declared layout have null turns, so
    that they can be counted and a mapping be declared for them.
    """
    parsed = records.withColumn("turns", F.try_parse_json(record))
    found = _mapped(fingerprint(F.col("turns")), lambda name, kind: F.try_variant_get("turns", f"$.{name}", kind), LAYOUTS)
    return parsed.withColumn("turns", found).drop(record)


def _mapped(kind: Column, field_of: Callable[[str, str], Column], layouts: dict[str, dict]) -> Column:
    """Turns by the mapping that the fingerprint ``kind`` selects, null where none is declared."""
    found = F.lit(None).cast(TURNS)
    for fields, layout in layouts.items():
        found = F.when(kind == F.xxhash64(F.lit(fields)), _turns(field_of, layout).cast(TURNS)).otherwise(found)
    return found


def _paths(kind: DataType) -> str:
    """The nested fields of a column's type, written as in ``LAYOUTS``."""
    if isinstance(kind, ArrayType):
        return f": ARRAY<{_paths(kind.elementType).removeprefix(': ')}>"
    if isinstance(kind, StructType):
        return f": OBJECT<{', '.join(sorted(f.name + _paths(f.dataType) for f in kind))}>"
    return ""


def turns_of_columns(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``records`` and ``turns``, read from the other columns.

    The fields of a record are the columns that it fills, so one table can hold records
    of many layouts.  No text is parsed or copied to find the layout, whatever its
    length.  Records of no declared layout have null turns.
    """
    columns = {f.name: f.name + _paths(f.dataType) for f in sorted(records.schema, key=lambda f: f.name) if f.name not in keep}
    filled = F.array_compact(F.array(*[F.when(F.col(f"`{name}`").isNotNull(), F.lit(path)) for name, path in columns.items()]))
    kind = F.xxhash64(F.concat(F.lit("OBJECT<"), F.array_join(filled, ", "), F.lit(">")))
    usable = {fields: layout for fields, layout in LAYOUTS.items()
              if columns.keys() >= ({layout["list"]} if "list" in layout else {name for _, names in layout["turns"] for name in names})}
    return records.select(*keep, _mapped(kind, lambda name, _: F.col(f"`{name}`"), usable).alias("turns"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def _restore(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_turns(turns: Column) -> Column:
    """The turns in the template."""
    return F.array_join(F.transform(turns, lambda x: F.concat(F.lit(TURN), _escape(x["role"]), F.lit(TEXT), _escape(x["text"]), F.lit(END))), "")


def _pieces(formatted: Column) -> Column:
    """Role and text of each turn as they stand in the formatted text, still escaped."""
    split = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(split, F.lit(1), F.size(split) - 1), lambda x: F.struct(
        F.substring_index(F.substring(x, F.lit(len(TURN) + 1), F.length(x)), TEXT, 1).alias("role"), F.substring_index(x, TEXT, -1).alias("text")))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    return F.transform(_pieces(formatted), lambda x: F.struct(_restore(x["role"]).alias("role"), _restore(x["text"]).alias("text")))


def loss_mask(formatted: Column) -> Column:
    """Stretches of a formatted text to learn from: the texts of assistant turns, as start and end in code points."""
    marks = len(TURN) + len(TEXT)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(_pieces(formatted), start, lambda done, x: F.struct(
        (done["at"] + marks + F.length(x["role"]) + F.length(x["text"]) + len(END)).alias("at"),
        F.when(x["role"] == "assistant", F.array_append(done["spans"], F.struct(
            (done["at"] + marks + F.length(x["role"])).alias("start"), (done["at"] + marks + F.length(x["role"]) + F.length(x["text"])).alias("end"))))
         .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under a loss mask, with control strings restored."""
    return F.array_join(F.transform(mask, lambda x: _restore(F.substring(formatted, x["start"] + 1, x["end"] - x["start"]))), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Conversations given as one row for each turn: conv_id, formatted and loss_mask.

    Turns are in order of ``turn``, then role and text; repeated turns are all
    kept.  Missing roles and texts are empty.  Rows without a conv_id are one conversation.
    """
    plain = lambda name: F.coalesce(name, F.lit(""))
    messages = F.array_sort(F.collect_list(F.struct("turn", plain("role").alias("role"), plain("text").alias("text"))))
    records = rows.groupBy("conv_id").agg(F.transform(messages, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("content"))).alias("messages"))
    formatted = turns_of_columns(records, ["conv_id"]).select("conv_id", format_turns(F.col("turns")).alias("formatted"))
    return formatted.withColumn("loss_mask", loss_mask(F.col("formatted")))


def summarize(formatted: DataFrame) -> DataFrame:
    """Digest of formatted conversations, read back from their text.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end for each
    turn), loss_chars, loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    turns = F.array_join(F.transform(read_turns(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    loss = masked_text(F.col("formatted"), F.col("loss_mask"))
    return formatted.select("conv_id", F.size(_pieces(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                            F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
