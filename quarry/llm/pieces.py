"""SentencePiece encoding and decoding in one pass over each text.

An Aho-Corasick automaton over all pieces reports, at each position, every piece
that ends there (it follows the output links).  Each of them extends the best
segmentation up to its start; the best result is kept, as in Viterbi's algorithm.
For a unigram model the best has the highest sum of scores.  A byte-pair model
allows a piece only after a piece that it would not have merged with otherwise:
merging gives a sequence of pieces exactly if it gives each two neighbours when
they stand alone, so one segmentation remains at each position.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.tables import Recent, map_columns
from quarry.sources.tables import read_table

SPACE = "▁"

LETTER = "[A-Za-z\u00c0-\u024f]"

#: Chunks, and pairs of pieces, that a Python worker remembers for sure; it may hold twice as many.
_REMEMBERED = 200_000
_UNKNOWN = -1
_NEVER = float("inf")


def chunk_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts texts where no piece can lie across.

    That is before spaces, which pieces hold at their start only, at line ends,
    and between a word and each mark that follows a letter in no piece.
    """
    inside = {piece[m.end()] for piece in pieces for m in re.finditer(f"{LETTER}(?=.)", piece, re.DOTALL)}
    marks = re.escape("".join(c for c in string.punctuation if c not in inside))
    word = f"{SPACE}?{LETTER}++(?=[{marks}{SPACE}\n]|\\Z)|" if marks else ""
    return re.compile(f"{word}{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")


class PieceModel:
    """A SentencePiece model with byte fallback and identity normalisation.

    Texts are encoded as by the model's own library: a space goes before the
    text, and characters without a piece become their UTF-8 bytes.
    """

    def __init__(self, definition: bytes, byte_pairs: bool = True) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=definition)
        count = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(count)]
        self.scores = [model.get_score(i) for i in range(count)]
        self.byte_pairs = byte_pairs
        self.ids, self.byte_ids = {}, {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        if any("\n" in piece for piece in self.ids):
            raise ValueError("texts are cut at line ends, which no piece may hold")
        self.bytes_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        # As text: pieces, and the bytes that are a character by themselves.
        self.shown = [chr(b[0]) if (b := self.bytes_of.get(i)) and b[0] < 128 else p for i, p in enumerate(self.pieces)]
        self.partial = np.array([i in self.bytes_of and self.bytes_of[i][0] >= 128 for i in range(count)])
        self.chunks = chunk_pattern(self.ids)
        self._adjacent: dict[int, bool] = {}
        self._halves: dict[str, tuple[str, str] | None] = {}
        self._recent = Recent(_REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging by definition: the best-scored neighbours first, the leftmost of equals."""
        *_, last = self._merges(list(text))
        return last

    def _merges(self, parts: list[str]) -> Iterator[list[str]]:
        """The parts of a text before and after each merge."""
        while True:
            yield parts
            pairs = [(-self.scores[self.ids[p]], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.ids]
            if not pairs:
                return
            at = min(pairs)[1]
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]

    def _made_of(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge gives ``piece``; none for a character, or if merging never gives it."""
        if piece not in self._halves:
            *_, before, last = None, None, *self._merges(list(piece))
            self._halves[piece] = tuple(before) if last == [piece] and before else None
        return self._halves[piece]

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are; ``before`` may be unknown or a text's start.

        Goes back through the merges that made the two, the latest first.  The
        parts that meet at the border must not form a piece that would have been
        merged before one of them was merged on.
        """
        right = self.pieces[piece]
        if len(right) > 1 and not self._made_of(right):
            return False
        if before == _UNKNOWN:
            return True
        left = self.pieces[before]
        until = (_NEVER, 0)  # when the parts at the border change; at the same score the left one does first
        while True:
            joined = self.ids.get(left + right)
            if joined is not None and (-self.scores[joined], 1) < until:
                return False
            ways = [
                ((-self.scores[self.ids[part]], side), halves)
                for part, side in ((left, 0), (right, 2))
                if (halves := self._made_of(part))
            ]
            if not ways:
                return True
            until, halves = max(ways)
            if until[1]:
                right = halves[0]
            else:
                left = halves[1]

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a piece of text between spaces."""
        size = len(chunk)
        best, last = [0.0] + [None] * size, [_UNKNOWN] * (size + 1)
        start_of = list(range(-1, size))
        adjacent, count, scores, done = self._adjacent, len(self.pieces), self.scores, 0
        for end, (piece, length) in self.automaton.iter(chunk):
            end += 1
            while done < end - 1:  # places where no piece ends: one character becomes bytes
                done += 1
                if best[done] is None:
                    best[done] = best[done - 1]
            start = end - length
            if self.byte_pairs:
                if last[end] >= 0:  # merging leaves one segmentation up to here
                    continue
                before = last[start]
                allowed = adjacent.get(before * count + piece)
                if allowed is None:
                    allowed = adjacent[before * count + piece] = self.may_follow(before, piece)
                if not allowed:
                    continue
            score = best[start] + scores[piece]
            if best[end] is None or score > best[end]:
                best[end], last[end], start_of[end] = score, piece, start
        ids, at = [], size
        while at:
            if last[at] == _UNKNOWN:
                ids += [self.byte_ids[b] for b in reversed(chunk[at - 1].encode())]
            else:
                ids.append(last[at])
            at = start_of[at]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        if len(self._adjacent) > 2 * _REMEMBERED:
            self._adjacent.clear()
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        new = self._recent.missing(set(chunks))
        known = self._recent.known
        for chunk in new:
            known[chunk] = np.array(self.encode_chunk(chunk), np.int32).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding put before it."""
        codes = ids.tolist()
        if not self.partial[ids].any():
            text = "".join(map(self.shown.__getitem__, codes))
        else:
            raw = b"".join([self.bytes_of.get(i) or self.pieces[i].encode() for i in codes])
            text = raw.decode(errors="replace")
        return text.replace(SPACE, " ")[1:]


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``restored`` of every document.

    ``restored`` tells whether decoding the ids gives the text again; it is
    false only for texts that hold the space mark U+2581 itself.  Null and
    empty texts have no ids and count as restored.
    """
    with open(model_file, "rb") as file:
        definition = file.read()

    def make():
        model = _model(definition)

        def run(doc_id, text):
            ids = [model.encode(t or "") for t in text]
            same = [model.decode(i) == (t or "") for i, t in zip(ids, text, strict=True)]
            return {"doc_id": doc_id, "ids": ids, "n_ids": [len(i) for i in ids], "restored": same}

        return run

    return map_columns(
        docs.select("doc_id", "text"), "doc_id long, ids array<int>, n_ids long, restored boolean", make
    )


_models: dict[bytes, PieceModel] = {}


def _model(definition: bytes) -> PieceModel:
    """One model per Python worker, with all chunks it has seen."""
    if definition not in _models:
        _models[definition] = PieceModel(definition)
    return _models[definition]


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document of the corpus, checked by decoding them."""
    return encoded(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
