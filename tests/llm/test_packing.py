"""Packed sequences: whole documents, no gaps, and as few sequences as an exhaustive search needs."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, part int, at string, length int"


def fullest_by_trying(pieces: list[int], room: int) -> int:
    return max(sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k) if sum(c) <= room)


def test_fullest_combination():
    rng = random.Random(2)
    for _ in range(300):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        counts = {length: pieces.count(length) for length in sorted(set(pieces))}
        room = rng.randint(0, 60)
        chosen = packing.fullest(list(counts), counts, room)
        assert all(0 < count <= counts[length] for length, count in chosen.items())
        assert sum(length * count for length, count in chosen.items()) == fullest_by_trying(pieces, room)


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(4)
    for size in (1, 50, 20_000):
        lengths = np.minimum(512, rng.lognormal(4, 1, size).astype(int) + 1)
        counts = {int(a): int(b) for a, b in zip(*np.unique(lengths, return_counts=True), strict=True)}
        used: dict[int, int] = {}
        sequences = 0
        for times, chosen in packing.fill_sequences(counts, 512):
            assert times > 0 and sum(length * count for length, count in chosen.items()) <= 512
            sequences += times
            for length, count in chosen.items():
                used[length] = used.get(length, 0) + times * count
        assert used == counts
        if size == 20_000:
            assert sequences == -(-int(lengths.sum()) // 512)  # not one more than the tokens need


def test_documents_in_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    words = "river stone light green walk, under bridge. morning Letter é 42".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(200)]
    texts += texts[:1] * 100 + [None, "", " \n", " ".join(rng.choices(words, k=900))]
    rows = [(i if i % 50 else None, text, 7, "x", 1) for i, text in enumerate(texts)]  # some share a null id
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    placed = packing.packed(packing.token_pieces(docs, TOKENIZER, 64), 64)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts)

    pieces = sorted(placed.collect(), key=lambda row: (row["part"], row["doc_id"] or -1, row["start"]))
    for row in pieces:
        assert row["start"] == 64 * row["piece"] and len(row["ids"]) == 4 * row["length"] <= 256
    by_id = {}
    for row in pieces:
        by_id.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    for i, ids in by_id.items():
        if i is not None:
            assert ids == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]

    sequences = packing.sequences(placed).collect()
    total = sum(map(len, expected))
    assert len(sequences) == -(-total // 64)
    read = []
    for row in sequences:
        assert len(row["ids"]) == 4 * sum(row["lengths"]) <= 256
        read += np.frombuffer(row["ids"], "<u4").tolist()
    assert sorted(read) == sorted(i for ids in expected for i in ids)
    offsets = {}
    for row in placed.collect():
        offsets.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for found in offsets.values():
        ends = np.cumsum([length for _, length in sorted(found)]).tolist()
        assert [at for at, _ in sorted(found)] == [0, *ends[:-1]]


def test_nothing_to_pack(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.packed(packing.token_pieces(none, TOKENIZER)).count() == 0
