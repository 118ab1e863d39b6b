"""All corpus stages in a row, over a small folder of made-up tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from quarry.llm.pieces import PieceModel
from tests.llm.test_documents import SCHEMA, sentence


def test_stages_in_a_row(spark, scratch):
    rng = random.Random(21)
    good = [sentence(rng, 80) for _ in range(30)]
    leaked = sentence(rng, 30)
    texts = {i: text for i, text in enumerate(good)}
    rows = list(texts.items())
    rows += [(100, good[0]), (101, good[1] + " end"), (5, good[5]), (None, good[6]), (None, good[6])]  # copies
    rows += [(102, None), (103, ""), (104, "too short"), (105, "x " * 300)]  # no good texts
    rows += [(106, f"{sentence(rng, 40)} {leaked} {sentence(rng, 40)}")]
    private = sentence(rng, 60)
    rows += [(107, f"{private} write to someone@mail.example today")]
    documents = [(i, text, "en", "a", len(text or ""), 1, "x", 2) for i, text in rows]
    spark.createDataFrame(documents, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    items = spark.createDataFrame([("q1", leaked), (None, good[9]), ("q2", None)], "item_id string, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")

    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(found) == [*range(30), 107]
    assert all(row["restored"] and row["n_ids"] == len(row["ids"]) for row in found.values())
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    assert model.decode(np.array(found[3]["ids"])) == good[3]
    assert model.decode(np.array(found[107]["ids"])) == f"{private} write to <email> today"
