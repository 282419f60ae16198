"""Conversations of any common layout as one training format, with built-in functions only.

A record's layout is recognised by a fingerprint: the hash of those of its
nested field paths that a layout names.  It selects a mapping, which is one
SQL expression that gives the record's turns as role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as t

_TURNS = "array<struct<role:string,text:string>>"
#: Field paths of each layout and its turns; the first whose paths a record has is taken.
LAYOUTS = [
    (["messages[].content", "messages[].role"], "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    (["conversations[].from", "conversations[].value"],
     "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"),
    (["input", "instruction", "output"],
     "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))"),
    (["instruction", "output"], "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    (["completion", "prompt"], "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    (["prompt", "response"], "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
]
#: Types of the fields that the mappings read.
FIELDS = {
    "messages": "array<struct<role:string,content:string>>", "conversations": "array<struct<from:string,value:string>>",
    "instruction": "string", "input": "string", "output": "string", "prompt": "string", "completion": "string", "response": "string",
}
#: A table with one row a turn has these columns beside the conversation's id.
TURN_ROWS = ["role", "text", "turn"]

HEAD, TAIL = "### ", " </turn>\n"
#: Control strings and what stands for them inside a text. The backslash is escaped first and restored last.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\e"), (":", "\\c")]


def field_paths(schema: t.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(schema, t.StructType):
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(schema, t.ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    return [prefix]


def fingerprint(paths: Column) -> Column:
    """Hash of a list of field paths in any order."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def _names(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _mapped(df: DataFrame, key: str, paths: Column) -> DataFrame:
    turns = F.lit(None).cast(_TURNS)
    for names, mapping in reversed(LAYOUTS):
        same = fingerprint(F.array_intersect(paths, _names(names))) == fingerprint(_names(names))
        turns = F.when(same, F.expr(mapping).cast(_TURNS)).otherwise(turns)
    empty = F.array().cast(_TURNS)
    filled = F.transform(F.coalesce(turns, empty), lambda x: F.struct(
        F.coalesce(x["role"], F.lit("")).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text")))
    return df.select(F.col(key), filled.alias("turns"))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """``key, turns`` from a table in any of the layouts, or with one row a turn.

    Turn rows are put in the order of ``turn`` (nulls first, ties by role and
    text).  Null roles and texts are empty.  Other columns are ignored; a table
    of no known layout gives records without turns.
    """
    paths = field_paths(records.schema)
    if set(TURN_ROWS) <= set(paths):
        rows = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
        records = records.groupBy(key).agg(rows.alias("messages"))
        paths = field_paths(records.schema)
    top = {p.split("[")[0].split(".")[0] for p in paths}
    present = [F.col(name) if name in top else F.lit(None).cast(kind).alias(name) for name, kind in FIELDS.items()]
    return _mapped(records.select(key, *present), key, _names(paths))


def canonical_turns_of_json(records: DataFrame, key: str, record: str) -> DataFrame:
    """``key, turns`` from JSON texts whose layouts may differ from row to row; what is no JSON object has no turns."""
    known = sorted({p for names, _ in LAYOUTS for p in names})
    parsed = records.select(F.col(key), F.try_parse_json(F.col(record)).alias("_record"))

    def present(path: str) -> Column:
        top, _, field = path.partition("[].")
        if not field:
            return F.try_variant_get("_record", f"$.{top}", "variant").isNotNull()
        elements = F.try_variant_get("_record", f"$.{top}", "array<variant>")
        return F.exists(elements, lambda x: F.try_variant_get(x, f"$.{field}", "variant").isNotNull())  # any element may lack a field

    has = [F.when(present(p), F.lit(p)) for p in known]
    fields = [F.try_variant_get("_record", f"$.{name}", kind).alias(name) for name, kind in FIELDS.items()]
    return _mapped(parsed.select(key, F.array_compact(F.array(*has)).alias("_paths"), *fields), key, F.col("_paths"))


def _escape(text: Column, also: int = 3) -> Column:
    for plain, code in ESCAPES[:also]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that was escaped: every backslash begins a code, so the order of the codes is all that matters."""
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_turns(canonical: DataFrame, key: str, learn: str = "assistant") -> DataFrame:
    """``key, formatted, loss_spans`` from ``key, turns``.

    Each turn is ``### role: text </turn>`` and a newline.  Control strings
    inside roles and texts are escaped, so the turns can be read back exactly.
    ``loss_spans`` are the texts of the role ``learn``, as ``start`` (from 1)
    and ``length`` in characters of ``formatted``.
    """
    parts = F.transform("turns", lambda x: F.struct(
        (x["role"] == learn).alias("learn"), F.concat(F.lit(HEAD), _escape(x["role"], 4), F.lit(": ")).alias("head"), _escape(x["text"]).alias("text")))
    whole = F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["text"], F.lit(TAIL))), "")
    spans = F.aggregate(
        "parts", F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["head"]) + F.length(x["text"]) + len(TAIL)).alias("at"),
            F.when(x["learn"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(x["head"])).alias("start"), F.length(x["text"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return canonical.select(key, parts.alias("parts")).select(key, whole.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns that ``format_turns`` wrote."""
    lines = F.split(formatted, TAIL)

    def turn(line: Column) -> Column:
        colon = F.instr(line, F.lit(": "))  # roles hold none
        return F.struct(unescape(F.substring(line, F.lit(len(HEAD) + 1), colon - len(HEAD) - 1)).alias("role"),
                        unescape(F.substring(line, colon + 2, F.length(line))).alias("text"))

    return F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), turn)


def formatted_digest(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """What every conversation reads back as: its turns, and all text under the loss mask, as digests."""
    formatted = format_turns(canonical_turns(records, key), key)
    turns = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"], s["length"]))), "")
    read = formatted.select(key, "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
