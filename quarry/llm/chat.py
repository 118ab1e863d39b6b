"""Chat formatting: records of several layouts become turns, and turns one text.

Which layout a record has is told by a fingerprint, the hash of the nested field
paths that it has out of all known ones.  The fingerprint selects a declarative
mapping to turns.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Layouts: field paths of a record, and its turns as SQL over the record ``v`` (a variant).
#: A turn is ``named_struct('at', order, 'role', ..., 'text', ...)``.
LAYOUTS = {
    "turn row": (
        ("$.conv_id", "$.turn", "$.role", "$.text"),
        "array(named_struct('at', variant_get(v, '$.turn', 'bigint'), 'role', variant_get(v, '$.role', 'string'), "
        "'text', variant_get(v, '$.text', 'string')))",
    ),
    "messages": (
        ("$.messages[0].role", "$.messages[0].content"),
        "transform(variant_get(v, '$.messages', 'array<struct<role:string,content:string>>'), "
        "(m, i) -> named_struct('at', bigint(i), 'role', m.role, 'text', m.content))",
    ),
    "exchange": (
        ("$.conversations[0].from", "$.conversations[0].value"),
        "transform(variant_get(v, '$.conversations', 'array<struct<from:string,value:string>>'), (m, i) -> "
        "named_struct('at', bigint(i), 'role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.from END, 'text', m.value))",
    ),
    "instruction": (
        ("$.instruction", "$.output"),
        "array(named_struct('at', 0L, 'role', 'user', 'text', variant_get(v, '$.instruction', 'string')), "
        "named_struct('at', 1L, 'role', 'assistant', 'text', variant_get(v, '$.output', 'string')))",
    ),
    "instruction with input": (
        ("$.instruction", "$.input", "$.output"),
        "array(named_struct('at', 0L, 'role', 'user', 'text', concat_ws('\\n\\n', "
        "variant_get(v, '$.instruction', 'string'), nullif(variant_get(v, '$.input', 'string'), ''))), "
        "named_struct('at', 1L, 'role', 'assistant', 'text', variant_get(v, '$.output', 'string')))",
    ),
    "prompt": (
        ("$.prompt", "$.completion"),
        "array(named_struct('at', 0L, 'role', 'user', 'text', variant_get(v, '$.prompt', 'string')), "
        "named_struct('at', 1L, 'role', 'assistant', 'text', variant_get(v, '$.completion', 'string')))",
    ),
}

#: Strings with a meaning in this template or in common tokenizers; texts never hold them unescaped.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
ESCAPE = "␛"
ROLE, TEXT, END = "<|", "|>\n", "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with every control string broken up by the escape mark and a number."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(f"{ESCAPE}0"))
    for number, control in enumerate(CONTROLS, 1):
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}{ESCAPE}{number}{control[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    for number, control in enumerate(CONTROLS, 1):
        text = F.replace(text, F.lit(f"{control[0]}{ESCAPE}{number}{control[1:]}"), F.lit(control))
    return F.replace(text, F.lit(f"{ESCAPE}0"), F.lit(ESCAPE))


def _path_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), " "))


def canonical_turns(records: DataFrame, record: str = "record", key: str = "conv_id") -> DataFrame:
    """``key, layout, at, role, text``: the turns of JSON records of any known layout.

    Fields outside the known paths do not matter.  A record of an unknown
    layout, or that is not JSON, gives one row with a null layout and role.
    """
    known = sorted({path for paths, _ in LAYOUTS.values() for path in paths})
    v = F.try_parse_json(record)
    rows = records.select(key, v.alias("v"))
    present = F.array(*(F.when(F.try_variant_get("v", p, "variant").isNotNull(), F.lit(p)) for p in known))
    rows = rows.withColumn("fingerprint", _path_hash(F.array_compact(present)))
    layout, turns = F.lit(None).cast("string"), F.lit(None)
    for name, (paths, mapping) in LAYOUTS.items():
        same = F.col("fingerprint") == _path_hash(F.array(*(F.lit(p) for p in paths)))
        layout = F.when(same, name).otherwise(layout)
        turns = F.when(same, F.expr(mapping)).otherwise(turns)
    return rows.select(key, layout.alias("layout"), F.explode_outer(turns).alias("t")).select(key, "layout", "t.*")


def formatted(turns: DataFrame, key: str = "conv_id", learned: str = "assistant") -> DataFrame:
    """``key, formatted, loss``: one text per conversation and the spans to learn from.

    Turns are in the order of ``at``, ties by role and text; null roles and
    texts are empty; repeated rows are repeated turns.  ``loss`` lists start
    and length, in characters of ``formatted``, of the texts of role ``learned``.
    """
    role, text = escaped(F.coalesce("role", F.lit(""))), escaped(F.coalesce("text", F.lit("")))
    parts = turns.select(
        key,
        "at",
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.concat(F.lit(ROLE), role, F.lit(TEXT)).alias("head"),
    ).withColumn("size", F.length("head") + F.length("text") + len(END))
    order = Window.partitionBy(key).orderBy("at", "role", "text")
    until = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = parts.withColumn("number", F.row_number().over(order)).withColumn("end", until)
    start = F.col("end") - len(END) - F.length("text")
    piece = F.struct("number", F.concat("head", "text", F.lit(END)).alias("piece"))
    span = F.when(F.col("role") == learned, F.struct(start.alias("start"), F.length("text").alias("length")))
    return placed.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(piece))["piece"], "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as turn rows, read the texts back and digest what they say.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, line end, text and
    line end per turn), ``loss_chars, loss_sha256`` (of the texts to learn
    from) and ``formatted_chars``.
    """
    record = F.to_json(F.struct("conv_id", "turn", "role", "text"), {"ignoreNullFields": "false"})
    texts = formatted(canonical_turns(conversations.select("conv_id", record.alias("record"))))
    turns = F.split("formatted", r"<\|end\|>\n")
    said = F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.concat(
            unescaped(F.substring_index(t, TEXT, 1).substr(F.lit(len(ROLE) + 1), F.length(t))),
            F.lit("\n"),
            unescaped(t.substr(F.length(F.substring_index(t, TEXT, 1)) + len(TEXT) + 1, F.length(t))),
            F.lit("\n"),
        ),
    )
    learned = F.transform(
        "loss", lambda s: unescaped(F.col("formatted").substr((s.start + 1).cast("int"), s.length))
    )
    return texts.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), said.alias("said"),
        F.array_join(learned, "").alias("learned"),
    ).select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
