"""Token ids in entropy-coded blocks that are read back in parallel.

Texts are encoded once, the ids are counted over the whole corpus, and one
frequency table codes all blocks with a range asymmetric numeral system (Duda,
2013; 64-bit states, 32-bit words).  A block holds whole documents and is coded
in interleaved lanes, so that numpy handles one id of every lane at a time.
Blocks do not depend on each other.  Inside a block, checkpoints hold the lane
states and a checksum, so that reading can start or be verified at each of them.

A folder of this format holds three Parquet tables: ``frequencies`` (``token,
frequency``, which sum to 2^20), ``blocks`` and ``parts`` (``part, tokens_before``).
Blocks are in ascending document order by ``part`` and ``block``; ``inside`` counts
the ids of earlier blocks of the same part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quarry.llm.tables import Recent, map_columns
from quarry.session import scratch_path
from quarry.sources.tables import read_table

END_OF_DOCUMENT = 1
SCALE_BITS = 20
LOWEST_STATE = 1 << 31

BLOCK_SCHEMA = (
    "part int, block int, inside long, doc_ids array<long>, lengths array<int>, n_tokens int, lanes int, rows_apart int, "
    "words binary, states binary, word_at array<int>, crc32 array<long>"
)

#: Encoded words that a Python worker remembers for sure; it may hold twice as many.
_REMEMBERED = 500_000


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that lower-case texts, drop white space, part letters from
    other characters and mark the last token of each part with ``</w>``; a text
    then has the ids of its words.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        if len(vocabulary) > 1 << 16:
            raise ValueError("ids are stored in 16 bits")
        self.last = np.zeros(1 << 16, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.recent = Recent(_REMEMBERED)

    def encode(self, texts: list) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        raws = [(text or "").encode() for text in texts]
        # Names of special tokens are the only ones whose case matters.
        split = [(raw if b"<|" in raw else raw.lower()).split() for raw in raws]
        self._learn(self.recent.missing(set().union(*split)))
        known = self.recent.known
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        ended = {}
        for word in new:
            bare = word.rstrip(b".,;:!?")
            if len(bare) < len(word) and bare[-1:].isalnum():
                ended[word] = bare, word[len(bare) :]
        known = self.recent.known
        new = new.difference(ended).union(set().union(*ended.values()).difference(known))
        words = [word.decode() for word in new]
        self._encode_letters([word for word in words if word.isalpha()])
        self._encode_each([word for word in words if not word.isalpha()])
        for word, (bare, marks) in ended.items():
            known[word] = known[bare] + known[marks]

    def _encode_each(self, words: list[str]) -> None:
        for word, code in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.recent.known[word.encode()] = np.array(code.ids, "<u2").tobytes()

    def _encode_letters(self, words: list[str], at_once: int = 500) -> None:
        """Words of letters only have one last token each, which tells them apart in one text."""
        for start in range(0, len(words), at_once):
            some = words[start : start + at_once]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u2")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(some):  # a letter that the tokenizer takes apart
                self._encode_each(some)
                continue
            raw = ids.tobytes()
            for word, a, b in zip(some, [0, *ends.tolist()], ends.tolist(), strict=False):
                self.recent.known[word.encode()] = raw[2 * a : 2 * b]


_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, with all words it has seen."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, unsigned 16-bit, end id last) of every document.

    A null text has no ids but the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    end = END_OF_DOCUMENT.to_bytes(2, "little")

    def make():
        encoder = word_encoder(definition)
        return lambda doc_id, text: {"doc_id": doc_id, "ids": [ids + end for ids in encoder.encode(text)]}

    return map_columns(docs.select("doc_id", "text"), "doc_id long, ids binary", make)


def count_ids(tokens: DataFrame) -> DataFrame:
    """Uses of each id over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2")
            total += np.bincount(ids, minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["token", "n"])

    counts = tokens.select("ids").mapInArrow(count, "token int, n long")
    return counts.groupBy("token").agg(F.sum("n").alias("n"))


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts``, at least 1 where used, that sum to 2^20."""
    frequencies = np.where(counts > 0, np.maximum(1, counts * ((1 << SCALE_BITS) / max(1, counts.sum()))), 0)
    frequencies = frequencies.astype(np.int64)
    while over := int(frequencies.sum()) - (1 << SCALE_BITS):
        most = int(frequencies.argmax())
        frequencies[most] -= min(over, max(1, int(frequencies[most]) // 2))
    return frequencies


class Coder:
    """Encodes and decodes blocks of ids under one table of frequencies."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.below = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.filler = int(frequencies.argmax())
        self.token_at = np.repeat(np.arange(len(frequencies), dtype=np.uint16), frequencies)

    def encode(self, ids: np.ndarray, lanes: int = 2048, rows_apart: int = 256) -> dict:
        """One block: its words, and per checkpoint the lane states, place in the words and checksum."""
        lanes = max(1, min(lanes, len(ids) // 64))
        table = np.full((-(-len(ids) // lanes), lanes), self.filler, np.uint16)
        table.reshape(-1)[: len(ids)] = ids
        state, words, states, pieces = np.full(lanes, LOWEST_STATE, np.uint64), [], [], []
        high, low = np.uint64(32), np.uint64(0xFFFFFFFF)
        for row in range(len(table) - 1, -1, -1):
            frequency = self.frequency[table[row]]
            full = np.flatnonzero(state >= frequency << np.uint64(63 - SCALE_BITS))
            words.append((state[full] & low).astype("<u4"))
            state[full] >>= high
            quotient = state // frequency
            state = (quotient << np.uint64(SCALE_BITS)) + (state - quotient * frequency) + self.below[table[row]]
            if row % rows_apart == 0:
                states.append(state.astype("<u8"))
        upto = np.cumsum([0] + [len(w) for w in reversed(words)])
        for start in range(0, len(ids), lanes * rows_apart):
            pieces.append(zlib.crc32(ids[start : start + lanes * rows_apart].astype("<u2").tobytes()))
        return {
            "n_tokens": len(ids),
            "lanes": lanes,
            "rows_apart": rows_apart,
            "words": np.concatenate(words[::-1]).tobytes(),
            "states": np.concatenate(states[::-1]).tobytes(),
            "word_at": [int(upto[row]) for row in range(0, len(table), rows_apart)],
            "crc32": pieces,
        }

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids from checkpoint ``first`` up to ``last`` (exclusive; default: all), each part verified."""
        lanes, apart = block["lanes"], block["rows_apart"]
        states = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)
        words = np.frombuffer(block["words"], "<u4")
        mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        parts = []
        for point in range(first, len(states) if last is None else last):
            start = point * apart * lanes
            count = min(apart * lanes, block["n_tokens"] - start)
            table = np.empty((-(-count // lanes), lanes), np.uint16)
            state, at = states[point].copy(), block["word_at"][point]
            for row in range(len(table)):
                slot = state & mask
                table[row] = token = self.token_at[slot]
                state = self.frequency[token] * (state >> bits) + slot - self.below[token]
                empty = np.flatnonzero(state < LOWEST_STATE)
                state[empty] = state[empty] << np.uint64(32) | words[at : at + len(empty)]
                at += len(empty)
            ids = table.reshape(-1)[:count]
            if zlib.crc32(ids.astype("<u2").tobytes()) != block["crc32"][point]:
                raise ValueError(f"checksum of part {block['part']}, block {block['block']}, checkpoint {point}")
            parts.append(ids)
        return np.concatenate(parts) if parts else np.empty(0, np.uint16)


def frequency_table(rows: list) -> np.ndarray:
    """Frequencies by id from the rows of the ``frequencies`` table (65,536 at most)."""
    frequencies = np.zeros(1 << 16, np.int64)
    for row in rows:
        frequencies[row["token"]] = row[1]
    return frequencies


def write_token_blocks(docs: DataFrame, tokenizer_file: str, path: str, block_tokens: int = 1 << 20) -> None:
    """Encode all texts and write them as blocks to the new folder ``path``, in ascending ``doc_id`` order.

    A block ends with the document that brings it to ``block_tokens``.
    """
    spark = docs.sparkSession
    ids_path = scratch_path(spark, "token-ids")
    tokenized(docs, tokenizer_file).write.option("compression", "zstd").parquet(ids_path)
    tokens = spark.read.schema("doc_id long, ids binary").parquet(ids_path)
    frequencies = scaled_frequencies(frequency_table(count_ids(tokens).collect()))  # a row per id of the vocabulary
    used = np.flatnonzero(frequencies)
    spark.createDataFrame(
        [(int(t), int(frequencies[t])) for t in used], "token int, frequency int"
    ).coalesce(1).write.parquet(f"{path}/frequencies")

    arrow = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = Coder(frequencies), TaskContext.get().partitionId(), 0
        doc_ids, texts, size, inside = [], [], 0, 0

        def block() -> pa.RecordBatch:
            made = coder.encode(np.concatenate(texts))
            made |= {"part": part, "block": number, "inside": inside, "doc_ids": doc_ids, "lengths": [len(t) for t in texts]}
            return pa.RecordBatch.from_pylist([made], schema=arrow)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append(np.frombuffer(ids.as_py(), "<u2"))
                size += len(texts[-1])
                if size >= block_tokens:
                    yield block()
                    doc_ids, texts, size, number, inside = [], [], 0, number + 1, inside + size
        if texts:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per task that wrote blocks
    parts.select("part", before.alias("tokens_before")).write.parquet(f"{path}/parts")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of blocks: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is that of
    the ids as little-endian unsigned 32-bit integers.  Every checkpoint is
    verified.
    """
    frequencies = frequency_table(spark.read.parquet(f"{path}/frequencies").select("token", "frequency").collect())

    def make():
        coder = Coder(frequencies)

        def run(part, number, before, doc_ids, lengths, n_tokens, lanes, rows_apart, words, states, word_at, crc32):
            out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            names = ("part", "block", "n_tokens", "lanes", "rows_apart", "words", "states", "word_at", "crc32")
            columns = (part, number, n_tokens, lanes, rows_apart, words, states, word_at, crc32)
            for row, values in enumerate(zip(*columns, strict=True)):
                ids = coder.decode(dict(zip(names, values, strict=True))).astype("<u4")
                ends = np.cumsum(lengths[row])
                out["doc_id"] += doc_ids[row]
                out["start"] += (before[row] + ends - lengths[row]).tolist()
                out["n_tokens"] += lengths[row]
                out["ids_crc32"] += [zlib.crc32(piece.tobytes()) for piece in np.split(ids, ends[:-1])]
            return out

        return run

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    placed = blocks.join(spark.read.parquet(f"{path}/parts"), "part").select(
        "part",
        "block",
        (F.col("tokens_before") + F.col("inside")).alias("before"),
        *(c for c in blocks.columns if c not in ("part", "block", "inside")),
    )
    return map_columns(placed, "doc_id long, start long, n_tokens long, ids_crc32 long", make, rows=1)


def document_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token blocks and list its documents as read back from them."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-blocks")
    write_token_blocks(read_table(spark, root, "documents"), tokenizer_file, path)
    return read_token_blocks(spark, path)
