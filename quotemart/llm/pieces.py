"""Encoding and decoding of whole texts with a SentencePiece BPE model.

Byte-pair merging has one result for every prefix of a text, so each prefix
has one last piece. An automaton finds all pieces that end at a place; the one
that merging would leave there is the one that stands next to the last piece
before it, which a test of the two pieces alone decides. From the table of
last pieces the ids are read backwards. A text takes time in proportion to
its length, however long it is without a blank.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.documents import id_and_text, slices
from quotemart.llm.text import utf8

BLANK = "▁"  # stands for a space inside pieces
_REMEMBERED_LENGTH = 24
_PROBE = "Probe  of\na model: l'été, 月 \U0001f9ff 1234 \x00 aaaaaaa"


class PieceTable:
    """The pieces of a BPE model with byte fallback, ready to encode and to decode.

    The ids of short stretches are remembered. After ``most`` new ones, those
    not met since the last ``most`` are forgotten.
    """

    def __init__(self, model: bytes, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        plain.sort(key=self.library.get_score, reverse=True)
        self._byte = {int(names[i][1:-1], 16): i for i in range(n) if self.library.is_byte(i)}
        self._bytes = [b""] * n
        for value, i in self._byte.items():
            self._bytes[i] = bytes([value])
        for i in plain:
            self._bytes[i] = names[i].replace(BLANK, " ").encode()

        # Pieces are named by their place in the order of merging; single characters come first of all.
        order = [i for i in plain if len(names[i]) == 1] + [i for i in plain if len(names[i]) > 1]
        self._ids = order
        self._sizes = [len(names[i]) for i in order]
        self._merged = {}
        self._left, self._right = list(range(len(order))), list(range(len(order)))
        self._build([names[i] for i in order])
        self.fits = lru_cache(maxsize=1 << 17)(self._fits)

        self._stretches = self._cuts([names[i] for i in order])
        self._most, self._known, self._older = most, {}, {}

    @staticmethod
    def _cuts(names: list[str]) -> re.Pattern:
        """Cuts a text into stretches that no piece reaches over, so that most are words, which texts repeat.

        A stretch ends before a blank, and after letters. Characters that some
        piece joins to a following mark don't count as letters here.
        """
        lone = "".join(c for c in "\n\t\r" if not any(c in name and len(name) > 1 for name in names))
        letter = re.compile(r"[^\W\d_]")
        joined = {a for name in names for a, b in pairwise(name) if letter.match(a) and not letter.match(b)}
        others = re.escape("".join(sorted(joined)))
        letters, mark = f"[^\\W\\d_{others}]", f"(?:[^\\w{BLANK}{lone}]|[\\d_{others}])"
        cuts = f"{BLANK}+{mark}*{letters}*|{mark}+{letters}*|{letters}+"
        cuts = re.compile(cuts + (f"|[{lone}]" if lone else ""))
        if any(len(cuts.findall(name)) != 1 for name in names):
            raise ValueError("pieces of the model reach over blanks")
        return cuts

    def _build(self, names: list[str]) -> None:
        """Finds the two parts that each piece is merged from; a piece that merging never makes is left out."""
        from ahocorasick import Automaton

        place, self._automaton = {}, Automaton()
        for at, name in enumerate(names):
            if len(name) > 1:
                for cut in range(1, len(name)):
                    a, b = place.get(name[:cut]), place.get(name[cut:])
                    if a is not None and b is not None and self._fits(a, b, at):
                        break
                else:
                    continue
                self._left[at], self._right[at] = a, b
                self._merged[a, b] = at
                self._automaton.add_word(name, at)
            place[name] = at
        self._single = {name: at for name, at in place.items() if len(name) == 1}
        self._automaton.make_automaton()

    def _fits(self, a: int, b: int, limit: int | None = None) -> bool:
        """Whether merging leaves piece ``a`` before piece ``b`` as they are.

        The merges that made both are undone, the latest first. If the parts
        that then touch could have been merged earlier than the one just
        undone, the two would not have come about. Of equal merges the left
        one goes first.
        """
        limit = len(self._ids) if limit is None else limit
        while True:
            if self._merged.get((a, b), limit) < limit:
                return False
            whole_a, whole_b = self._left[a] == a, self._left[b] == b
            if whole_a and whole_b:
                return True
            if whole_b or (not whole_a and a > b):
                limit, a = a, self._right[a]
            else:
                limit, b = b + 1, self._left[b]

    def _encode_stretch(self, text: str) -> list[int]:
        last, done = list(map(self._single.get, text)), -1  # a character without a piece has None
        sizes, fits = self._sizes, self.fits
        for end, piece in self._automaton.iter(text):
            if end != done:  # a prefix has one last piece
                before = end - sizes[piece]
                if before < 0 or last[before] is None or fits(last[before], piece):
                    last[end], done = piece, end
        ids, at = [], len(text) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:
                ids.extend(self._byte[b] for b in reversed(text[at].encode()))
                at -= 1
            else:
                ids.append(self._ids[piece])
                at -= sizes[piece]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end."""
        if not text:
            return np.empty(0, np.int32)
        stretches = self._stretches.findall(BLANK + text.replace(" ", BLANK))
        found = list(map(self._known.get, stretches))
        if None in found:
            found = [self._learned(s) if ids is None else ids for s, ids in zip(stretches, found, strict=True)]
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def _learned(self, stretch: str) -> bytes:
        """The ids of a stretch as bytes, which are remembered if it is short."""
        ids = self._known.get(stretch) or self._older.get(stretch) or array("i", self._encode_stretch(stretch)).tobytes()
        if len(stretch) <= _REMEMBERED_LENGTH:
            if len(self._known) >= self._most:
                self._older, self._known = self._known, {}
            self._known[stretch] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids. Bytes that spell no character become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _piece_table(model: bytes) -> PieceTable:
    """One table for all tasks that a Python worker runs."""
    return PieceTable(model)


def read_model(model_file: str) -> bytes:
    """The content of a model file, which only the driver reads.

    Raises ValueError for a model that needs more than merging, such as one
    that normalises texts.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    table = _piece_table(model)
    ids = table.encode(_PROBE).tolist()
    if ids != table.library.encode(_PROBE) or table.decode(ids) != _PROBE:
        raise ValueError(f"{model_file} is no plain BPE model with byte fallback")
    return model


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row of ``docs``: doc_id and ids, the token ids of its whole text.

    A null text counts as empty and has no ids. Repeated rows are encoded one
    by one; an empty table gives an empty result. Strings of special tokens
    inside a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))

    def encode(batches):
        table = _piece_table(shared.value)
        for batch in slices(batches):
            found = [table.encode(t.decode("utf-8", "replace")) for t in utf8(batch.column(1))]
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_file))

    def decode(batches):
        table = _piece_table(shared.value)
        for batch in slices(batches):
            ends = np.cumsum(batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            ids = batch.column(1).flatten().to_numpy(zero_copy_only=False).tolist()
            texts = [table.decode(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)
