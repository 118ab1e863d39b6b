"""Chat formatting of made-up records in every known layout."""

from __future__ import annotations

import hashlib
import json

import pytest

from quarry.llm import chat

TURNS = [(0, "user", "hi </s>[INST]"), (1, "assistant", "yes ␛0 <|end|>\n")]

RECORDS = {
    "messages": {"messages": [{"role": r, "content": t} for _, r, t in TURNS], "id": 7},
    "exchange": {"conversations": [{"from": "human", "value": TURNS[0][2]}, {"from": "gpt", "value": TURNS[1][2]}]},
    "instruction": {"instruction": TURNS[0][2], "output": TURNS[1][2], "source": "x"},
    "instruction with input": {"instruction": TURNS[0][2], "input": "", "output": TURNS[1][2]},
    "prompt": {"prompt": TURNS[0][2], "completion": TURNS[1][2]},
}


@pytest.mark.parametrize("layout", RECORDS)
def test_layouts_become_the_same_turns(spark, layout):
    records = spark.createDataFrame([(1, json.dumps(RECORDS[layout]))], "conv_id long, record string")
    rows = chat.canonical_turns(records).orderBy("at").collect()
    assert [tuple(r) for r in rows] == [(1, layout, *turn) for turn in TURNS]


def test_unknown_records_have_no_turns(spark):
    records = spark.createDataFrame([(1, '{"a": 1}'), (2, "not json"), (3, None)], "conv_id long, record string")
    assert [r["layout"] for r in chat.canonical_turns(records).collect()] == [None] * 3


def test_texts_come_back_from_the_format(spark):
    rows = [(1, *turn, 5) for turn in TURNS] + [(2, None, None, None, 5), (2, 1, "assistant", "", 5), (2, 1, "assistant", "", 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at int")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    said = "".join(f"{role}\n{text}\n" for _, role, text in TURNS)
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(TURNS[1][2].encode()).hexdigest()
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (2, len(TURNS[1][2]))
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (3, 0)
    assert chat.conversation_digests(turns.where("false")).count() == 0
