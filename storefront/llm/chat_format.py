r"""Chat records of any known layout as training text with a loss mask.

A record's nested field paths are hashed; the fingerprint selects a declarative
mapping that turns the record into canonical turns of role and text.  Turns are
then written as ``<|im_start|>role``, newline, text, ``<|im_end|>``, newline.
Control strings inside a text get a backslash after their first character
(``<\|im_end|>``), and one more if they have some already, so that reading back
restores every text exactly.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from storefront.llm.common import blocks, cut, running

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|nl|>"

# Control strings of this template and of other common ones, without their first character.
_TAIL = r"(\|(?:im_start|im_end|nl|endoftext)\|>|/?s>|</?SYS>>|/?INST\])"


@dataclass(frozen=True)
class Layout:
    """How records with the given field paths become turns.

    ``turns`` names an array field of messages with its role and text fields;
    ``fields`` lists pairs of a role and the record field that holds its text.
    """

    paths: str
    turns: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()


# Field paths in the notation of `field_paths`.
LAYOUTS = (
    Layout("{messages:[{content,role}]}", turns=("messages", "role", "content")),
    Layout("{messages:[{role,text}]}", turns=("messages", "role", "text")),
    Layout("{conversations:[{from,value}]}", turns=("conversations", "from", "value")),
    Layout("{completion,prompt}", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("{prompt,response}", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("{completion,prompt,system}", fields=(("system", "system"), ("user", "prompt"), ("assistant", "completion"))),
    Layout("{instruction,output}", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("{input,instruction,output}", fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("{answer,question}", fields=(("user", "question"), ("assistant", "answer"))),
)

# Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(kind: DataType) -> str:
    """The nested field names of a type, sorted, such as ``{messages:[{content,role}]}``."""
    if isinstance(kind, StructType):
        inner = sorted((f.name, field_paths(f.dataType)) for f in kind.fields)
        return "{" + ",".join(name + (":" + deeper if deeper else "") for name, deeper in inner) + "}"
    if isinstance(kind, ArrayType):
        return "[" + field_paths(kind.elementType) + "]"
    return ""


def fingerprint(paths: str) -> int:
    """The hash of field paths that `F.xxhash64` gives; any closing bracket will do, since the opening ones fix the structure."""
    digest = xxhash.xxh64_intdigest(paths.translate(str.maketrans(">]}", "~~~")).encode(), 42)
    return digest - (digest >> 63 << 64)


# What to do with a record is found by the hash of its field paths alone.
MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def _json_paths(record: Column) -> Column:
    """The same notation for JSON text, record by record; NULL for broken JSON."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    for pattern, by in ((r"OBJECT<", "{"), (r"ARRAY<", "["), (r": (?=[\[{])", ":"), (r": [A-Z]+(\([0-9,]+\))?", ""), (", ", ",")):
        schema = F.regexp_replace(schema, pattern, by)
    return F.translate(schema, ">]}", "~~~")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _common_role(role: Column) -> Column:
    for name, common in ROLES.items():
        role = F.when(role == name, common).otherwise(role)
    return role


def turns_of_struct(df: DataFrame, column: str) -> Column:
    """Canonical turns of a struct column, by the fingerprint of its field paths."""
    paths = field_paths(df.schema[column].dataType)
    layout = MAPPINGS.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"unknown record layout {paths}")
    record = F.col(column)
    if layout.turns:
        items, role, text = layout.turns
        return F.transform(record[items], lambda m: _turn(m[role], m[text]))
    return F.array(*[_turn(F.lit(role), record[field]) for role, field in layout.fields])


def _messages_of_json(record: Column, items: str, role: str, text: str) -> Column:
    parsed = F.from_json(F.get_json_object(record, f"$.{items}"), f"array<struct<`{role}`:string,`{text}`:string>>")
    return F.transform(parsed, lambda m: _turn(_common_role(m[role]), m[text]))


def turns_of_json(record: Column) -> Column:
    """Canonical turns of JSON records that may each have another layout.

    Broken JSON and unknown layouts give NULL; a missing text is empty.
    """
    own = F.xxhash64(_json_paths(record))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for known, layout in MAPPINGS.items():
        if layout.turns:
            found = _messages_of_json(record, *layout.turns)
        else:
            found = F.array(*[_turn(F.lit(r), F.get_json_object(record, f"$.{f}")) for r, f in layout.fields])
        turns = F.when(own == known, found).otherwise(turns)
    return turns


def records_of_rows(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rows of (key, turn, role, text) as one record per key: ``key`` and ``record.messages``.

    Turns are in ascending order, NULL last; equal turn numbers are ordered by
    role and text, and repeated rows stay.  A conversation is one record, so it
    must fit in a task.
    """
    row = F.struct(F.col("turn").isNull().alias("n"), "turn", "role", "text")
    messages = F.transform(F.sort_array(F.collect_list(row)), lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return rows.groupBy(key).agg(F.struct(messages.alias("messages")).alias("record"))


def escape(text: Column) -> Column:
    """``text`` without live control strings; see the module's description."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _TAIL, r"$1$2$3")


def format_turns(df: DataFrame, turns: Column) -> DataFrame:
    """``df`` with ``formatted`` and ``loss_spans`` (columns of these names are replaced).

    ``loss_spans`` holds start and end (exclusive), in code points, of every
    assistant text within ``formatted``: the part that training learns from.
    Empty turns lists give an empty string; NULL turns give NULL.
    """
    def piece(t: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        return F.struct(head.alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn"))

    tail = len(END) + 1
    out = df.withColumn("_pieces", F.transform(turns, piece))
    out = out.withColumn("_lengths", F.transform("_pieces", lambda p: (F.length(p["head"]) + F.length(p["body"]) + tail).cast("bigint")))
    placed = F.zip_with(
        "_pieces",
        running(F.col("_lengths")),
        lambda p, at: F.struct(
            p["learn"].alias("learn"),
            (at + F.length(p["head"])).alias("start"),
            (at + F.length(p["head"]) + F.length(p["body"])).alias("end"),
        ),
    )
    spans = F.transform(F.filter(placed, lambda p: p["learn"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    formatted = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END + "\n"))), "")
    return out.withColumns({"formatted": formatted, "loss_spans": spans}).drop("_pieces", "_lengths")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(p: Column) -> Column:
        head = F.substring_index(p, "\n", 1)
        role = F.replace(F.substring(head, len(START) + 1, F.length(head)), F.lit(BREAK), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(p, F.length(head) + 2, F.length(p))).alias("text"))

    return F.transform(parts, turn)


def learned_text(df: DataFrame) -> DataFrame:
    """``df`` with ``learned``: all text under the loss mask, unescaped, in order."""
    out = df.withColumn("_blocks", blocks(F.col("formatted")))
    texts = F.transform("loss_spans", lambda s: unescape(cut(F.col("_blocks"), s["start"], s["end"])))
    return out.withColumn("learned", F.array_join(texts, "")).drop("_blocks")
