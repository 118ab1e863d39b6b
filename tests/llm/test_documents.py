"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    decontamination,
    languages,
    licenses,
    near_copies,
    personal_data,
    pieces,
    quality,
    shards,
    token_blocks,
)

WORDS = "the of and river stone light green walk under bridge morning letter window answer quiet garden".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key long, _id string, size int"


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(count))


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    texts: list[str | None] = [sentence(rng, rng.randint(1, 90)) for _ in range(60)]
    texts += texts[:9]  # exact copies
    texts += [t + " end" for t in texts[9:18] if t]  # near copies
    texts += [None, "", "", " \n\t ", "Ééé ÀB c\x1cd", "x" * 70_000, sentence(rng, 9_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null fields, repeated rows and extra columns named like internal ones."""
    rows = [
        (i, t, [None, "en", "de"][i % 3], [None, "a", "a", "b"][i % 4], len(t or ""), i, "x", 1)
        for i, t in enumerate(made_up_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(made_up_texts())
    return {row["doc_id"]: row for row in rows}


def test_quality_measures(docs, none):
    found = by_id(quality.judged(docs))
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        if len(words) < 1000:
            assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 20 or 100 * row["n_repeat_words"] > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judged(none).count() == 0


def test_repeated_words_by_definition():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        hit = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(hit)


def test_quality_rejects_what_is_unusual_for_its_group(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60), "en", "a") for i in range(300)]
    rows += [(1000, " ".join(f"{w}###" for w in sentence(rng, 60).split()), "en", "a")]
    rows += [(1001, " ".join(w for w in WORDS for _ in range(5)), "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(docs).collect()}
    assert kept == set(range(300))


def test_quality_of_a_junk_source_does_not_depend_on_its_size(spark):
    # Made-up texts; a fifth of the characters of the junk are symbols.
    rng = random.Random(6)
    rows = [(i, sentence(rng, 60), "en", "a") for i in range(1500)]
    for source, count in (("b", 199), ("c", 260)):
        junk = (" ".join(w + "#" * rng.choice([1, 1, 2]) for w in sentence(rng, 60).split()) for _ in range(count))
        rows += [(len(rows) + i, text, "en", source) for i, text in enumerate(junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["source"] for r in quality.keep_good(docs).select("source").distinct().collect()} == {"a"}


def test_near_copies_match_all_pairs(docs, none):
    found = by_id(near_copies.near_copy_groups(docs))
    prints = np.array([near_copies.fingerprint(t) for t in made_up_texts()])
    parent = list(range(len(prints)))
    for _ in parent:
        for i in range(len(prints)):
            near = [j for j, p in enumerate(prints.tolist()) if ((p ^ int(prints[i])) % 2**64).bit_count() <= 4]
            parent[i] = min(parent[j] for j in near)
    assert [found[i]["component_id"] for i in range(len(parent))] == parent
    assert int(found[3]["fingerprint"], 16) == int(prints[3]) % 2**64
    assert near_copies.near_copy_groups(none).count() == 0
    kept = {r["doc_id"] for r in near_copies.keep_one_of_each(docs).collect()}
    assert kept == {i for i, p in enumerate(parent) if p == i}


def test_fingerprints_four_bits_apart_share_a_key():
    rng = np.random.default_rng(1)
    prints = rng.integers(-(2**63), 2**63, 3000)
    others = prints.copy()
    for i, row in enumerate(others):
        for bit in rng.choice(64, 4, replace=False):
            row ^= np.int64(np.uint64(1) << np.uint64(bit))
        others[i] = row
    keys = [set(zip(*map(np.ndarray.tolist, near_copies.search_keys(p)), strict=True)) for p in (prints, others)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_long_runs_link_what_is_connected():
    chain = np.array([(1 << i) - 1 for i in range(60)] + [-1 << 32], np.int64)  # neighbours one bit apart
    ends, roots = near_copies._linked_run(chain, np.arange(61), 1)
    assert sorted(ends) == list(range(1, 60))
    assert set(roots) == {0}


def test_contamination_word_by_word(spark, docs, none):
    texts = made_up_texts()
    items = [(0, " ".join(texts[20].split()[:14]) if len(texts[20].split()) > 14 else texts[20]), (1, texts[30]), (2, "Bridge"),
             (3, "quiet, garden"), (4, None), (5, ""), (None, "river"), (10, texts[30])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.contaminated(docs, benchmark))

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            for k in range(len(p) - n + 1) if n and item is not None else ():
                for s in range(len(w) - n + 1):
                    if w[s] == p[k] and w[s : s + n] == p[k : k + n]:
                        hit.update(range(s, s + n))
                        ids.add(item)
        assert (found[i]["n_words"], found[i]["n_hit"], set(found[i]["items"] or ())) == (len(w), len(hit), ids)
    assert decontamination.contaminated(none, benchmark).count() == 0
    assert not decontamination.contaminated(docs, benchmark.where("false")).where("n_hit > 0").count()


def test_token_blocks_round_trip(spark, docs, none, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.write_token_blocks(docs, file, scratch, block_tokens=500)
    found = by_id(token_blocks.read_token_blocks(spark, scratch))
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, text in enumerate(made_up_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        row = found[i]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_blocks.write_token_blocks(none, file, f"{scratch}-none")
    assert token_blocks.read_token_blocks(spark, f"{scratch}-none").count() == 0


def test_words_encode_as_the_whole_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as definition:
        encoder = token_blocks.WordEncoder(definition.read())
    rng, bits = random.Random(1), ["don't", "'s", "THE", "É", ".", ",", " ", "\n", "12", "<|endoftext|>", "”", "İ", "漢", "\x1c"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u2").tolist() == whole


def test_blocks_start_at_checkpoints_and_notice_damage():
    ids = np.random.default_rng(2).zipf(1.5, 5000).clip(max=40_000).astype(np.uint16)
    coder = token_blocks.Coder(token_blocks.scaled_frequencies(np.bincount(ids, minlength=1 << 16)))
    block = coder.encode(ids, lanes=16, rows_apart=64) | {"part": 0, "block": 0}
    assert (coder.decode(block) == ids).all()
    assert (coder.decode(block, 2, 4) == ids[2048:4096]).all()
    words = bytearray(block["words"])
    words[100] ^= 1  # made-up damage
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block | {"words": bytes(words)})


def test_shards_keep_equal_texts_and_smallest_capacity(docs, none):
    found = by_id(shards.sharded(docs, 4))
    texts = made_up_texts()
    for shard in {r["shard"] for r in found.values()}:
        slots = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    for text in set(texts):
        assert len({found[i]["shard"] for i, t in enumerate(texts) if (t or "") == (text or "")}) == 1
    assert all(found[i]["size"] == len((t or "").encode()) + 1 for i, t in enumerate(texts))
    assert shards.sharded(none).count() == 0


def test_minimax_search_in_rounds_is_exact(monkeypatch):
    monkeypatch.setattr(shards, "MOST_ENDS", 50)
    rng = np.random.default_rng(3)
    for _ in range(30):
        ends = np.cumsum(rng.integers(1, 2000, 3000))

        def ends_within(windows, step, ends=ends):
            inside = np.concatenate([ends[(ends > a) & (ends <= b)] for a, b in windows])
            last = {int(e) // step: int(e) for e in inside}
            return np.array(sorted(last.values())), len(last) == len(inside)

        cuts = shards.minimax_cuts(int(ends[-1]), 8, ends_within)
        assert np.diff([0, *cuts]).max() == shards.smallest_capacity(ends, 8)


def test_large_groups_leave_no_shard_unused(spark):
    def sizes(groups):
        ends = np.cumsum(groups)

        def ends_within(windows, step):
            inside = np.concatenate([ends[(ends > a) & (ends <= b)] for a, b in windows])
            last = {int(e) // step: int(e) for e in inside}
            return np.array(sorted(last.values()), np.int64), len(last) == len(inside)

        return np.diff([0, *shards.minimax_cuts(int(ends[-1]), 8, ends_within)])

    small = [10] * 300
    for groups in (small + [3000] + small, [3000] + small * 2, small * 2 + [3000], small + [3000, 9000] + small):
        rest = [n for n in sizes(groups) if n not in (3000, 9000)]
        assert len(sizes(groups)) == 8
        assert max(rest) <= 1.4 * min(rest)
    assert sorted(sizes([10] * 9)) == [10] * 7 + [20]
    assert list(sizes([5, 1, 7])) == [5, 1, 7]

    rows = [(i, "the same text" * 3 if i % 3 == 0 else f"text {i} " * 4) for i in range(600)]
    found = shards.sharded(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["shard"] for r in found} == set(range(8))


def test_languages_on_held_out_texts(spark):
    parts = {"aa": ["ba", "ko", "mi", "ra"], "bb": ["sch", "ung", "ei", "tz"], "cc": ["ção", "ão", "lh", "os"]}
    rng = random.Random(4)
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
        for i, lang in enumerate(rng.choices(list(parts), k=300))
    ]
    odd = [(900, None, "aa"), (901, "12 !", "bb"), (902, "ungei", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    filters = languages.train(docs.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in languages.identified(docs, filters).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "bb"]
    assert languages.identified(docs, languages.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_filters_know_the_sequences_of_each_of_many_languages(spark):
    """70 made-up languages: one script, letters of their own."""
    rng = random.Random(8)
    letters = [chr(0x4E00 + i) for i in range(700)]
    rows = []
    for n in range(70):
        own = letters[10 * n : 10 * n + 10]
        texts = ["".join(rng.choices([*own, " "], k=200)) for _ in range(4)]
        rows += [(4 * n + i, text, f"lang{n:02}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = languages.train(docs.where("doc_id % 4 != 0"), least_share=0)
    found = {r["doc_id"]: r["lang_pred"] for r in languages.identified(docs, filters).collect()}
    assert found == {doc_id: lang for doc_id, _, lang in rows}
    exact = {lang: set() for _, _, lang in rows}
    for doc_id, text, lang in rows:
        if doc_id % 4:
            exact[lang].update(languages.letter_sequences(text).tolist())
    probes = np.array(sorted(set().union(*exact.values())), np.uint64)
    masks = filters.masks(probes)
    false = 0
    for number, lang in enumerate(filters.languages):
        known = (masks[number // 64] >> np.uint64(number % 64) & np.uint64(1)).astype(bool)
        really = np.array([p in exact[lang] for p in probes.tolist()])
        assert known[really].all()
        false += int((known & ~really).sum())
    assert false <= 1e-4 * len(probes) * 70


def test_pieces_match_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    found = by_id(pieces.encoded(docs, file))
    for i, text in enumerate(made_up_texts()):
        assert found[i]["restored"]
        assert (found[i]["ids"] or []) == library.encode(text or "")
    with open(file, "rb") as definition:
        model = pieces.PieceModel(definition.read())
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["a", "  ", " ", "the", "ing", "\n", "é", "漢", "🙂", "▁", "er", "\t"], k=rng.randint(0, 12)))
        assert model.encode(text).tolist() == library.encode(text)


def test_personal_data_by_form_and_context(spark, docs, none):
    # Made-up addresses and numbers.
    text = "mail a.b@c.example or x@y, host 10.0.0.255 not 10.0.0.256, card 4111-1111-1111-1111, call +1 (555) 010-9999."
    spans = personal_data.known_spans(text)
    assert [(k, text[a:b]) for a, k, b in spans] == [
        ("email", "a.b@c.example"),
        ("ip", "10.0.0.255"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    rows = [(i, f"note {i} contact phone +1 619 555 {1000 + i} of the") for i in range(30)]
    rows += [(100, "my contact phone 55501234 today"), (101, "order of 55509999 the"), (102, None), (103, "")]
    rows += [(104, "my contact phone 0171 555 1234 or 12 today"), (105, "a contact phone AB1234, of 12 or 0171 555 1234.")]
    rows += [(106, "my contact phone 12 today"), (107, "a page 12 of 12"), (108, "my contact phone (0171) 555-99 today")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(made_up).collect()}
    assert masked[0] == "note 0 contact phone <phone> of the"
    assert masked[100] == "my contact phone <phone> today"
    assert masked[104] == "my contact phone <phone> or 12 today"
    assert masked[105] == "a contact phone <phone>, of 12 or <phone>."
    assert masked[106] == "my contact phone <phone> today"
    assert masked[107] == "a page 12 of 12"
    assert masked[108] == "my contact phone <phone> today"
    assert [masked[i] for i in (101, 102, 103)] == ["order of 55509999 the", None, ""]
    assert sorted(personal_data.masked(docs).columns) == sorted(docs.columns)
    assert personal_data.personal_spans(none).count() == 0


def test_personal_data_is_followed_through_any_number_of_contexts(spark):
    # Made-up numbers: the values after each context are half known from the one before.
    steps = ["river", "stone", "light", "green", "bridge", "morning"]
    values = [[f"+1 619 555 {1000 + i}" for i in range(6)]]
    values += [[str(10_000_000 * (k + 1) + 7 * i) for i in range(6)] for k in range(len(steps))]
    texts = [f"{step} {step} {v} ends" for k, step in enumerate(steps) for v in values[k] + values[k + 1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all("<phone>" in r["text"] for r in personal_data.masked(docs).collect())


def test_uses_of_contexts_are_counted_exactly_with_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "FILTER_BITS", 64)
    docs = spark.createDataFrame([("a b c a b", ), ("a b a b 17 x", ), (None, )], "text string")
    contexts = spark.createDataFrame([("a b",), (" a",), ("b 00",), ("no use",)], "context string")
    uses = personal_data.context_uses(docs, contexts).collect()
    assert {r["context"]: r["uses"] for r in uses} == {"a b": 3, " a": 2, "b 00": 1}


def test_rows_that_share_an_id_or_have_none_are_treated_by_their_text(spark):
    # Made-up texts and addresses.
    rng = random.Random(11)
    good = [sentence(rng, 60) for _ in range(5)]
    rows = [(None, good[0]), (None, "too short"), (7, good[1]), (7, "short, too"), (1, good[2]), (9, good[2]), (9, good[3])]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")

    def texts(df):
        return sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())

    kept = quality.keep_good(docs)
    assert texts(kept) == sorted([(0, good[0]), (7, good[1]), (1, good[2]), (9, good[2]), (9, good[3])])
    assert texts(near_copies.keep_one_of_each(kept)) == sorted([(0, good[0]), (7, good[1]), (1, good[2]), (9, good[3])])
    equal = kept.union(kept).union(kept.where("doc_id is null or doc_id = 7"))  # equal rows, with an id and without
    assert texts(near_copies.keep_one_of_each(equal)) == sorted([(0, good[0]), (7, good[1]), (1, good[2]), (9, good[3])])
    items = spark.createDataFrame([("q", good[0])], "item_id string, text string")
    rows = [(None, good[0]), (None, good[1]), (7, good[0]), (7, good[2])]
    clean = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert texts(clean) == sorted([(0, good[1]), (7, good[2])])
    rows = [(None, "write to a@b.example now"), (None, "nothing to hide in here"), (7, "x@y.example"), (7, "to x@y.example")]
    masked = personal_data.masked(spark.createDataFrame(rows, "doc_id long, text string"))
    assert texts(masked) == [(0, "nothing to hide in here"), (0, "write to <email> now"), (7, "<email>"), (7, "to <email>")]


def test_licence_features_by_definition(spark):
    rng = random.Random(11)
    words = ["license", "licence", "licensed", "licenced", "the", "of", "this", "work", "and"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)] + ["river " * 20_000 + "license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in rows.select("i", licenses.features_of(licenses.words_of(F.col("text"))).alias("found")).collect():
        said = texts[row["i"]].split()
        runs = [said[a : a + k] for k in range(1, 5) for a in range(len(said) - k + 1)]
        assert len(row["found"]) == len(set(row["found"]))
        assert set(row["found"]) == {" ".join(run) for run in runs}


def test_licence_features_are_found_in_all_lines(spark):
    rng = random.Random(12)
    features = ["a", "b", "c", "a b", "b b", "c a", "a b c", "c b a", "a a b b"]
    texts = ["\n".join("".join(rng.choices("abcx ", k=rng.randint(0, 9))).replace("", " ") for _ in range(9)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    held = rows.select("i", licenses.known_sequences(F.col("text"), features).alias("t")).select("i", "t.lines", F.inline("t.found"))
    held = held.select("i", "gram", F.inline(licenses.passages_around(F.col("first"), F.col("last"), F.col("lines"))))
    found = {tuple(row) for row in held.collect()}
    expected = set()
    for i, text in enumerate(texts):
        lines = [line.split() for line in text.split("\n") if line.split()]
        for width in (1, 2, 4, 8, 16, 32, 64, 128):
            step = max(1, width // 2)
            ends = [at for at in range(0, len(lines), step) if at + width >= len(lines)][:1]
            for at in range(0, ends[0] + 1 if ends and len(lines) > width // 2 else 0, step):
                said = " ".join(word for line in lines[at : at + width] for word in line)
                place = (at, min(at + width, len(lines)) - 1)
                expected |= {(i, gram, *place) for gram in features if f" {gram} " in f" {said} "}
    assert found == expected


def test_notices_without_usual_licence_words(spark):
    # Made-up notices.
    rows = [
        (1, "Available under the AGPL, version 3"),
        (2, "To the extent possible under law, the author has waived all\nrelated or neighboring rights to this work."),
        (3, "The version of the work under the bridge is available to all."),
    ]
    found = licenses.licensed(spark.createDataFrame(rows, "doc_id long, text string"), licenses.train(spark)).collect()
    assert sorted((r["doc_id"], r["licences"], r["n_notices"]) for r in found) == [(1, ["AGPL"], 1), (2, ["CC0"], 1), (3, [], 0)]


def test_licences(spark):
    # Made-up notices.
    rows = [
        (1, "He lost his driving license.\nCopyright 2020 Foo. Distributed under the BSD 3-Clause License.", "x"),
        (2, "MIT is a university", "x"),
        (3, None, "x"),
        (4, "", "x"),
        (5, "This project is licensed under the terms of the MIT license.", "x"),
        (5, "This project is licensed under the terms of the MIT license.", "x"),
        (5, "The same id without a notice.", "x"),
        (None, "Released under the ISC License.", "x"),
        (None, "No license here.", "x"),
        (7, "You need a license, a permission and the copyright notice.", "x"),
        (8, "// Copyright 2009 Foo.\n// Use of this source code is governed by a BSD-style\n"
            "// license that can be found in the LICENSE file.\n\nint main;", "x"),
        (9, "/*\n * Permission is hereby granted, free\n * of charge, to any person\n * obtaining a copy of this\n *\n"
            " * software and associated documentation\n * files (the Software), to deal\n * in the Software without\n"
            " * restriction\n */\nReleased under the MIT License.", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = licenses.licensed(docs, licenses.train(spark)).collect()
    assert sorted((r["doc_id"] or 0, r["licences"], r["n_notices"]) for r in found) == [
        (0, [], 0), (0, ["ISC"], 1), (1, ["BSD"], 1), (2, [], 0), (3, [], 0), (4, [], 0), (5, [], 0), (5, ["MIT"], 1),
        (5, ["MIT"], 1), (7, [], 0), (8, ["BSD"], 1), (9, ["MIT"], 2),
    ]


def test_digest_of_items_is_that_of_their_ids(spark, sf0001):
    row = decontamination.document_contamination(spark, sf0001).where("n_items = 0").first()
    assert row["items_sha256"] == hashlib.sha256(b"").hexdigest()
