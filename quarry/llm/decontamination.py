"""Benchmark decontamination: documents that contain passages of benchmark items.

A set join with a prefix filter, in DataFrame functions only.  Every item is cut
into windows of consecutive words.  A document contains a window only if it
contains all word shingles of that window, so it is enough to look for the
rarest one (the prefix of the window when its shingles are ordered by rarity in
the corpus).  Its position gives the only place where the window can start;
places outside the document are dropped and the others are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored, text_key, without
from quarry.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

#: All ASCII characters but digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits of the filter that tells most document shingles from those of the benchmark.
FILTER_BITS = 1 << 20


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def _shingle(words: Column, start: Column, width: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, width), " ")


def _bit(words: Column, start: Column, width: int) -> Column:
    """Place of a shingle in the filter."""
    return F.pmod(F.xxhash64(*(F.get(words, start + i) for i in range(width))), F.lit(FILTER_BITS)).cast("int")


def _starts(count: Column, width: Column | int) -> Column:
    """Positions where ``width`` words fit into ``count``."""
    none = F.array().cast("array<int>")
    return F.when(count >= width, F.sequence(F.lit(0), (count - width).cast("int"))).otherwise(none)


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item_id``, ``words`` (joined) and ``n`` for every window of every item.

    An item of fewer words is one window; an item without words has none.
    """
    cut = items.select("item_id", words_of(F.col("text")).alias("w")).select(
        "item_id", "w", F.least(F.size("w"), F.lit(window)).alias("n")
    )
    return (
        cut.where("n > 0")
        .select("item_id", "w", "n", F.explode(_starts(F.size("w"), F.col("n"))).alias("start"))
        .select("item_id", _shingle(F.col("w"), F.col("start"), F.col("n")).alias("words"), "n")
        .distinct()
    )


def _shingle_filter(windows: DataFrame, width: int) -> Column | None:
    """A fixed-size bitmap of the ``width``-word shingles of the windows; none without windows."""
    w = F.split("words", " ")
    bits = windows.select(
        F.explode(F.transform(_starts(F.size(w), width), lambda i: _bit(w, i, width))).alias("bit")
    ).distinct()
    rows = (
        bits.groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("mask"))
        .collect()  # FILTER_BITS / 64 rows at most
    )
    if not rows:
        return None
    masks = [0] * (FILTER_BITS // 64)
    for row in rows:
        masks[row["word"]] = row["mask"]
    # A constant that the optimizer folds into one array.
    return F.from_json(F.lit(str(masks)), "array<bigint>")


def shingle_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per document: its number of words and the shingles that may be the benchmark's.

    The only pass over the texts: the shingles listed here are all that later
    steps need to compare windows word by word.  The filter passes every
    benchmark shingle and few others.
    """
    words = docs.select("doc_id", text_key().alias("text_key"), words_of(F.col("text")).alias("w"))
    hits = [F.array().cast("array<struct<pos:int,shingle:string>>")]
    for width in range(1, SHINGLE_WORDS + 1):
        longer = windows.where(F.col("n") >= width if width == SHINGLE_WORDS else F.col("n") == width)
        if (masks := _shingle_filter(longer, width)) is not None:
            hits.append(_listed_shingles(F.col("w"), width, masks))
    return words.select("doc_id", "text_key", F.size("w").cast("long").alias("n_words"), F.concat(*hits).alias("hits"))


def _listed_shingles(w: Column, width: int, masks: Column) -> Column:
    """Position and words of each ``width``-word shingle that the filter passes."""

    def listed(i):
        bit = _bit(w, i, width)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
        return F.get(masks, F.floor(bit / 64).cast("int")).bitwiseAND(mask) != 0

    return F.transform(
        F.filter(_starts(F.size(w), width), listed),
        lambda i: F.struct(i.alias("pos"), _shingle(w, i, width).alias("shingle")),
    )


def contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: which of its words lie in benchmark windows, and of which items.

    Returns ``doc_id, text_key, n_words, n_hit, items`` (distinct ids, null if none).
    Null and empty texts have no words; repeated rows come out repeated; an
    item without id or words matches nothing; empty tables give no hits.
    """
    windows = stored(item_windows(items.where(F.col("item_id").isNotNull()), window), "benchmark-windows")
    texts = windows.select("words", "n").distinct()
    documents = stored(shingle_hits(docs, texts), "benchmark-shingle-hits")
    hits = documents.select("doc_id", "text_key", "n_words", F.explode("hits").alias("h")).select(
        "doc_id", "text_key", "n_words", "h.pos", "h.shingle"
    )

    w, width = F.split("words", " "), F.least(F.col("n"), F.lit(SHINGLE_WORDS))
    shingles = texts.select(
        "words",
        "n",
        F.explode(
            F.transform(
                _starts(F.col("n"), width), lambda i: F.struct(i.alias("at"), _shingle(w, i, width).alias("shingle"))
            )
        ).alias("s"),
    ).select("words", "n", "s.at", "s.shingle")
    frequency = stored(
        hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).join(
            shingles.select("shingle").distinct(), "shingle", "left_semi"
        ),
        "benchmark-shingle-uses",
    )
    # Rarest shingle of each window; a window with a shingle that no document has cannot occur.
    prefixes = stored(
        shingles.join(frequency, "shingle", "left")
        .groupBy("words", "n")
        .agg(
            F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "shingle")).alias("rarest"),
        )
        .where("rarest.uses > 0")
        .select("words", "n", "rarest.at", "rarest.shingle"),
        "benchmark-prefixes",
    )
    start = F.col("pos") - F.col("at")
    places = (
        hits.join(prefixes, "shingle")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct(start.alias("start"), "n", "words")).alias("places"))
    )
    places = stored(places, "benchmark-candidates")
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))

    def needed(place: Column) -> Column:
        """Where each shingle of a window has to stand: position and words, in one string."""
        width, w = F.least(place.n, F.lit(SHINGLE_WORDS)), F.split(place.words, " ")
        return F.transform(
            _starts(place.n, width), lambda i: F.concat_ws(" ", place.start + i, _shingle(w, i, width))
        )

    missing = F.array_except(
        F.flatten(F.transform("places", needed)), F.transform("hits", lambda h: F.concat_ws(" ", h.pos, h.shingle))
    )
    # The one-element array has what is missing worked out once for all places.
    whole = F.transform(
        F.array(missing), lambda m: F.filter("places", lambda p: ~F.arrays_overlap(needed(p), m))
    )[0]
    matched = (
        documents.select("doc_id", "text_key", "hits")
        .join(places, same_row)
        .select("_id", "_key", whole.alias("p"))
        .where(F.size("p") > 0)
    )
    covered = F.array_distinct(F.flatten(F.transform("p", lambda p: F.sequence(p.start, p.start + p.n - 1))))
    matched = stored(
        matched.select(
            "_id", "_key", F.size(covered).cast("long").alias("n_hit"), F.array_distinct("p.words").alias("words")
        ),
        "benchmark-matches",
    )
    found = (
        matched.select("_id", "_key", "n_hit", F.explode("words").alias("words"))
        .join(windows.select("words", "item_id"), "words")
        .groupBy("_id", "_key")
        .agg(F.max("n_hit").alias("n_hit"), F.collect_set("item_id").alias("items"))
    )
    return documents.join(found, same_row, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), "items"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a window of a benchmark item."""
    return without(docs, contaminated(docs, items).where("n_hit > 0"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document of the corpus, with a digest of the item ids."""
    found = contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    none = F.array().cast("array<string>")
    ids = F.array_sort(F.coalesce(F.col("items").cast("array<string>"), none))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
