"""Language identification with Bloom filters that answer for all languages at once.

Each language has a Bloom filter of its usual letter sequences.  The filters
have the same size and lie bit-sliced in one table: row ``i`` holds bit ``i`` of
every filter, so one lookup gives the mask of all languages that know a sequence
(64 to a column of the table).
The known sequences of a text are counted per language, corrected for the false
positives that the filter of each language gives, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_columns, stored
from quarry.sources.tables import read_table

LENGTHS = (2, 3, 4)
FILTER_BITS = 1 << 20
HASHES = 3
UNDETERMINED = "und"

#: Training texts per language, taken in the order of a hash of their id.
SAMPLE_TEXTS = 2000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def letter_sequences(text: str | None) -> np.ndarray:
    """Hashes of all sequences of 2 to 4 letters of a text, word edges included as spaces.

    Letters are lower-cased; everything else counts as one space.
    """
    letters = "".join(c if c.isalpha() else " " for c in _letters_only(text or ""))
    codes = np.frombuffer(f" {' '.join(letters.split())} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    found = []
    for length in LENGTHS:
        count = len(codes) - length + 1
        if count < 1 or len(codes) <= 2:
            continue
        mixed = np.full(count, length, np.uint64)
        for i in range(length):
            mixed = (mixed ^ codes[i : i + count]) * _MULTIPLIERS[i]
            mixed ^= mixed >> np.uint64(29)
        found.append(mixed)
    return np.concatenate(found) if found else np.empty(0, np.uint64)


#: ASCII characters other than letters become spaces in one pass.
_ASCII = {i: " " for i in range(128) if not chr(i).isalpha()}


def _letters_only(text: str) -> str:
    return text.lower().translate(_ASCII)


def filter_rows(hashes: np.ndarray) -> np.ndarray:
    """Rows of the table that each sequence sets or looks up."""
    shifts = np.arange(HASHES, dtype=np.uint64) * np.uint64(20)
    return ((hashes[:, None] >> shifts) % np.uint64(FILTER_BITS)).astype(np.int64)


class LanguageFilters:
    """Bit-sliced filters, one per language."""

    def __init__(self, languages: list[str], sequences: list[np.ndarray]) -> None:
        self.languages = languages
        self.columns = np.zeros((-(-len(languages) // 64), FILTER_BITS), np.uint64)
        for number, hashes in enumerate(sequences):
            self.columns[number // 64][filter_rows(hashes).reshape(-1)] |= np.uint64(1 << number % 64)
        self.false_rate = (self.known_by(self.columns) / FILTER_BITS) ** HASHES

    def masks(self, hashes: np.ndarray) -> list[np.ndarray]:
        """The languages that know each sequence, as bit masks of 64 languages each."""
        rows = filter_rows(hashes)
        return [np.bitwise_and.reduce(column[rows], axis=1) for column in self.columns]

    def known_by(self, masks: Iterable[np.ndarray]) -> np.ndarray:
        """How many of the masks have the bit of each language."""
        bits = [(mask >> np.uint64(n) & np.uint64(1)).sum() for mask in masks for n in range(64)[: len(self.languages)]]
        return np.array(bits[: len(self.languages)], np.float64)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and the lead of its share of known sequences, 0 to 1; ``und`` without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        text = text or ""
        # A long text is looked up piece by piece; sequences across cuts do not count.
        for start in range(0, len(text), 1 << 16):
            hashes = letter_sequences(text[start : start + (1 << 16)])
            total += len(hashes)
            hits += self.known_by(self.masks(hashes))
        if not total or not len(hits):
            return UNDETERMINED, 0.0
        share = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        order = np.argsort(-share, kind="stable")  # ties go to the more common language
        rival = share[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float(share[order[0]] / max(share[order[0]] + rival, 1e-9))


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, least_share: float = 2e-5) -> LanguageFilters:
    """Learn the filters from ``doc_id, text, lang``; rows without text or language do not count.

    At most about ``sample_texts`` texts of each language are read.  A language
    knows a sequence that makes up at least ``least_share`` of its sequences
    and at least a tenth of that share in the language where it is most common.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # a row per language
    if not sizes:
        return LanguageFilters([], [])
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for row in sizes:
        bar = int(min(1.0, sample_texts / row["count"]) * (1 << 30))
        chosen = chosen | ((F.col("lang") == row["lang"]) & (order < bar))

    def make():
        def run(lang, text):
            out = {"lang": [], "sequence": [], "n": []}
            for name in set(lang):
                hashes = np.concatenate([letter_sequences(t) for t, x in zip(text, lang, strict=True) if x == name])
                unique, counts = np.unique(hashes.view(np.int64), return_counts=True)
                out["lang"] += [name] * len(unique)
                out["sequence"] += unique.tolist()
                out["n"] += counts.tolist()
            return out

        return run

    counted = map_columns(labelled.where(chosen).select("lang", "text"), "lang string, sequence long, n long", make)
    counted = stored(counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "letter-sequences")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counted.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(
        F.col("share") >= least_share
    )
    top = shares.groupBy("sequence").agg(F.max("share").alias("top"))
    known = shares.join(top, "sequence").where(F.col("share") * 10 >= F.col("top"))
    # At most 1 / least_share sequences per language.
    rows = known.groupBy("lang").agg(F.collect_list("sequence").alias("sequences")).collect()
    by_lang = {r["lang"]: np.array(r["sequences"], np.int64).view(np.uint64) for r in rows}
    names = [r["lang"] for r in sizes if r["lang"] in by_lang]
    return LanguageFilters(names, [by_lang[n] for n in names])


def identified(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone."""

    def make():
        def run(doc_id, text):
            found = [filters.predict(t) for t in text]
            return {"doc_id": doc_id, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return run

    return map_columns(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", make)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    filters = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identified(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
