"""Personal data: fixed patterns first, then identifiers found through their context.

Mail addresses, IP addresses, card and phone numbers that match by form are the
seeds.  The words before them become lexical patterns.  Patterns and the values
they occur with form a bipartite graph; in each round a pattern is scored by the
share of its uses that lead to known values, counted over the whole corpus, and
the values after high-scored patterns become known in turn (bootstrapping as in
Riloff and Jones, 1999).  That finds identifiers of a form no fixed pattern has.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import decisions, keyed, map_columns, row_key, stored, text_key
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

MAIL_USER = re.compile(r"[A-Za-z0-9._%+-]")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Runs of digits are taken whole; that gives the same matches without trying each digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")

#: What context can reveal: a word with a digit or a mail sign, or several groups of digits.
CANDIDATE = re.compile(r"[0-9@]")
DIGIT_GROUP = re.compile(r"[()./-]*[0-9][0-9()./-]*")
#: With so many digits or a mail sign, a revealed value is personal wherever it stands.
SPECIFIC_DIGITS = 5
CONTEXT_WORDS = 2
#: Size of the filter of contexts that every task holds.
FILTER_BITS = 1 << 22
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_QUOTES = "\"'`()[]{}<>,.;:!?"

_SPAN = "start:int,end:int,kind:string"


def passes_luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mail_spans(text: str) -> list[tuple[int, int]]:
    """Mail addresses, looked for from each ``@``."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and MAIL_USER.match(text, start - 1):
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        last = host.end() if host else at + 1
        if host:
            found.append((start, last))
        at = text.find("@", last)
    return found


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of everything that matches by form, in this order."""
    found = [(a, 0, b) for a, b in mail_spans(text)]
    if any(d in text for d in "0123456789"):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _folded(words: list[str]) -> str:
    return " ".join(words).encode().translate(_FOLD).decode()


def is_specific(value: str) -> bool:
    """Whether a value is long enough to mean the same wherever it stands."""
    return "@" in value or sum(c in "0123456789" for c in value) >= SPECIFIC_DIGITS


def occurrences(text: str, known: list[tuple[int, str, int]]) -> list[dict]:
    """Known values and all that may be an identifier, each with the words before it.

    That is every word with a digit or a mail sign.  Neighbouring groups of
    digits are one value; specific ones among them are also values of their own.
    """
    if not known and not any(c in text for c in "0123456789@"):
        return []
    found, before, ahead, reach = [], [""] * CONTEXT_WORDS, iter(known), 0
    span = next(ahead, None)
    run, run_end, joined = None, 0, []
    for m in WORD.finditer(text):
        word = m[0]
        while span and span[0] < m.end():
            start, kind, end = span
            found.append({"start": start, "end": end, "kind": kind, "value": text[start:end], "context": _folded(before)})
            reach, span = max(reach, end), next(ahead, None)
        follows, run_end = run is not None and "\n" not in text[run_end : m.start()], m.end()
        bare = word.strip(_QUOTES) if m.start() >= reach and CANDIDATE.search(word) else ""
        if bare:
            start = m.start() + word.index(bare)
            value = {"start": start, "end": start + len(bare), "kind": None, "value": bare, "context": _folded(before)}
            digits = DIGIT_GROUP.fullmatch(bare)
            if digits and follows:
                if not joined or joined[-1] is not run:
                    if is_specific(run["value"]):
                        found.append(dict(run))
                    joined.append(run)
                run["end"] = value["end"]
                if is_specific(bare):
                    found.append(value)
            else:
                found.append(value)
                run = value
            if not digits or word[-1] in ",.;:!?":
                run = None
        else:
            run = None
        before = before[1:] + [word]
    for value in joined:
        if text[value["start"] - 1 : value["start"]] == "(" and ")" in text[value["start"] : value["end"]]:
            value["start"] -= 1
        value["value"] = text[value["start"] : value["end"]]
    return found


def scanned(docs: DataFrame) -> DataFrame:
    """Per document: ``spans`` that match by form, and all ``occurrences``."""

    def make():
        def run(doc_id, key, text):
            known = [known_spans(t or "") for t in text]
            return {
                "doc_id": doc_id,
                "text_key": key,
                "spans": [[{"start": a, "end": b, "kind": k} for a, k, b in spans] for spans in known],
                "occurrences": [occurrences(t or "", spans) for t, spans in zip(text, known, strict=True)],
            }

        return run

    found = f"spans array<struct<{_SPAN}>>, occurrences array<struct<{_SPAN},value:string,context:string>>"
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    return map_columns(rows, f"doc_id long, text_key long, {found}", make)


def context_uses(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` (``context``) is followed by any word, over all texts.

    Tasks count the word pairs that pass a filter of fixed size; a join then
    keeps those that are contexts.  A full filter costs time, not results.
    """
    bit = F.crc32(F.col("context").cast("binary")) % FILTER_BITS
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    cells = contexts.groupBy(F.floor(bit / 64).cast("int").alias("cell")).agg(F.bit_or(mask).alias("mask"))
    table = np.zeros(FILTER_BITS // 64, "<i8")
    for cell, bits in cells.collect():
        table[cell] = bits
    packed = table.tobytes()

    def make():
        listed = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").tobytes()

        def run(text):
            seen: Counter = Counter()
            for t in text:
                words = [b""] * CONTEXT_WORDS + (t or "").encode().translate(_FOLD).split()
                follows = (b" ".join(words[i : i + CONTEXT_WORDS]) for i in range(len(words) - CONTEXT_WORDS))
                seen.update(c for c in follows if listed[crc32(c) % FILTER_BITS])
            return {"context": [c.decode() for c in seen], "uses": list(seen.values())}

        return run

    uses = map_columns(docs.select("text"), "context string, uses long", make)
    return uses.groupBy("context").agg(F.sum("uses").alias("uses")).join(contexts, "context", "left_semi")


def discovered(
    docs: DataFrame, scans: DataFrame, least_score: float = 0.5, least_values: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Identifiers that only their context reveals: ``value, kind``, and the patterns ``context, kind``.

    A pattern counts if at least ``least_values`` different known values of one
    kind follow it, in at least ``least_score`` of its uses in the corpus.  All
    that follows it is personal.  A value is so elsewhere too if it is specific
    or follows patterns in ``least_score`` of its own uses: a house number after
    a pattern does not make every equal number personal.
    Each round only adds values; the last one is that which finds none.
    """
    seen = scans.select(F.explode("occurrences").alias("o")).select("o.context", "o.value", "o.kind")
    edges = stored(
        seen.groupBy("context", "value").agg(F.max("kind").alias("kind"), F.count(F.lit(1)).alias("n")),
        "identifier-contexts",
    )
    found = edges.where("false").select("value", "kind")
    # Only patterns that precede enough known values and one more without a kind can reveal anything.
    open_contexts = stored(
        edges.groupBy("context")
        .agg(
            F.count("kind").alias("known"),
            F.count(F.lit(1)).alias("all"),
            F.greatest(*(F.count(F.when(F.col("kind") == k, 1)) for k in KINDS)).alias("most"),
        )
        .where((F.col("all") > F.col("known")) & (F.col("all") > least_values)),
        "open-contexts",
    )
    if open_contexts.where(F.col("most") >= least_values).isEmpty():
        return found, edges.where("false").select("context", "kind")
    open_contexts = open_contexts.select("context")
    totals = edges.groupBy("value").agg(F.sum("n").alias("value_uses"))
    edges = stored(
        edges.join(open_contexts, "context", "left_semi").join(totals, "value"), "open-identifier-contexts"
    )
    uses = stored(context_uses(docs, open_contexts), "context-uses")
    specific = F.col("value").contains("@") | (
        F.length(F.regexp_replace("value", "[^0-9]", "")) >= SPECIFIC_DIGITS
    )
    while True:
        now = edges.join(found.withColumnRenamed("kind", "new_kind"), "value", "left").select(
            "context", "value", "n", "value_uses", F.coalesce("kind", "new_kind").alias("kind")
        )
        patterns = (
            now.where("kind is not null")
            .groupBy("context", "kind")
            .agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("hits"))
            .join(uses, "context")
            .withColumn("score", F.col("hits") / F.greatest("uses", "hits"))
            .where((F.col("values") >= least_values) & (F.col("score") >= least_score))
            .groupBy("context")
            .agg(F.max(F.struct("score", "kind")).alias("best"))
        )
        patterns = stored(patterns, "identifier-patterns")
        new = (
            now.where("kind is null")
            .join(patterns, "context")
            .groupBy("value", "value_uses")
            .agg(F.max("best")["kind"].alias("kind"), F.sum("n").alias("hits"))
            .where(specific | (F.col("hits") >= least_score * F.col("value_uses")))
            .select("value", "kind")
        )
        new = stored(new, "new-identifiers")
        if new.isEmpty():
            return found, patterns.select("context", "best.kind")
        found = stored(found.unionByName(new), "identifiers")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans, added`` of every document: spans by form, and those that context added.

    Positions are code points, ends exclusive.  Null and empty texts have no
    spans; repeated rows come out repeated; an empty table gives none.
    """
    keyed = docs.select("doc_id", "text")
    scans = stored(scanned(keyed), "identifier-scans")
    values, patterns = discovered(keyed, scans)
    unknown = (
        scans.select("doc_id", "text_key", F.explode("occurrences").alias("o"))
        .where("o.kind is null")
        .select("doc_id", "text_key", "o.start", "o.end", "o.value", "o.context")
    )
    place = ["doc_id", "text_key", "start", "end"]
    more = (
        unknown.join(values, "value")
        .select(*place, "kind")
        .unionByName(unknown.join(patterns, "context").select(*place, "kind"))
        .groupBy(*place)
        .agg(F.max("kind").alias("kind"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct("start", "end", "kind")).alias("added"))
    )
    none = F.array().cast(f"array<struct<{_SPAN}>>")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return scans.join(more, same, "left").select(
        "doc_id", "text_key", "spans", F.coalesce("added", none).alias("added")
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind in the order of :data:`KINDS`."""
    rank = F.create_map(*(x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, rank[s.kind], s.end, s.kind.alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier replaced by its kind, as in ``<email>``.

    Overlapping spans become one, named after the first.  ``n_chars``, if there
    is one, is counted anew.  Other columns and texts without spans stay as they are.
    """
    spans = personal_spans(docs).select(
        row_key(F.col("text_key")).alias("key"), F.array_sort(F.concat("spans", "added")).alias("_spans")
    )
    spans = decisions(spans.where(F.size("_spans") > 0).dropDuplicates(["key"]), "identifier-spans")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    joined = keyed(docs).join(spans, "key", "left")
    text = F.col("row.text")

    def add(done: Column, span: Column) -> Column:
        between = text.substr(done.at + 1, F.greatest(span.start - done.at, F.lit(0)))
        mark = F.when(span.start >= done.at, F.concat(done.text, between, F.lit("<"), span.kind, F.lit(">")))
        return F.struct(F.coalesce(mark, done.text).alias("text"), F.greatest(span.end, done.at).alias("at"))

    clean = F.aggregate("_spans", start, add, lambda d: F.concat(d.text, text.substr(d.at + 1, F.length(text))))
    clean = F.when(F.col("_spans").isNull(), text).otherwise(clean)
    changed = {"text": clean}
    if "n_chars" in docs.columns:
        count = F.when(F.col("_spans").isNull(), F.col("row.n_chars")).otherwise(F.length(clean))
        changed["n_chars"] = count.cast(docs.schema["n_chars"].dataType)
    return joined.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of spans by form, and all spans."""
    found = personal_spans(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("spans", "added")).alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
