"""Byte-pair encoding and decoding with the vocabulary of a sentencepiece model.

Encoding gives the same ids as merging the best pair again and again, but
reads each word once. An Aho-Corasick automaton finds the longest piece at
every position; a piece may follow another when re-merging the two leaves the
seam between them open; where nothing fits, the last piece is taken back, its
position is marked as failed and a shorter piece is tried.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

# A worker remembers the ids of so many words, twice over: the newest, and those before them.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 300_000
LONGEST_REMEMBERED = 48


class PieceEncoder(dict):
    """Encodes and decodes texts with a BPE model that keeps white space as it is
    and falls back to bytes (`model`: the content of the model file).

    As a mapping it holds the packed ids of words it has seen: a word stands for
    itself after a space, or without one if it begins with a line feed.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("Ａ  a ") != f"{SPACE}Ａ{SPACE * 2}a{SPACE}":
            raise ValueError("the model normalises texts; only models that keep them as they are can be used")
        self.pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes, self.byte_ids, self.ids, self.scores = [], [0] * 256, {}, {}
        for i, piece in enumerate(self.pieces):
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i):
                self.bytes.append(b"")
            elif library.is_unknown(i):
                self.bytes.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.bytes.append(piece.replace(SPACE, " ").encode())
        # No piece joins a word to a space after it, or holds a line feed: these are safe places to cut.
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that reach over white space")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.sizes = list(map(len, self.pieces))
        # For each piece the next shorter one that begins it, or -1.
        self.shorter = [next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1) for p in self.pieces]
        self.singles = {p: i for p, i in self.ids.items() if len(p) == 1}
        self.edges: dict[tuple[str, int], list[tuple[str, float, float]]] = {}
        self.follows: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.runs = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")

    def merge(self, text: str, until: int = 1) -> list[str]:
        """The pieces of a short string, by merging the pair of best score (the first
        of equals) until none or `until` parts are left."""
        parts = list(text)
        while len(parts) > until:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at: 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """What stands at the left (0) or right (-1) edge of a piece while it is being
        merged: each part, and the scores of the merges that made it and that took it in."""
        key = (piece, side)
        if key not in self.edges:
            parts, taken = [], -np.inf
            while len(piece) > 1:
                made = self.scores[piece]
                parts.append((piece, made, taken))
                piece, taken = self.merge(piece, 2)[side], made
            self.edges[key] = [*parts, (piece, np.inf, taken)]
        return self.edges[key]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging left + right gives the two again: no merge over the seam
        has its turn while both its parts are there. Of equal merges the left one is first."""
        if left[-1] == right[0] == SPACE:  # runs of spaces have equal scores
            return self.merge(left + right) == [left, right]
        score = self.scores.get
        for a, a_made, a_taken in self._edge(left, -1):
            for b, b_made, b_taken in self._edge(right, 0):
                joined = score(a + b)
                if joined is not None and a_taken < min(joined, a_made, b_made) >= b_taken:
                    return False
        return True

    def _single(self, char: str) -> int:
        """The id of a character; one without a piece gets a number beyond the model's."""
        if char not in self.singles:
            self.singles[char] = len(self.pieces)
            self.pieces.append(char)
            self.sizes.append(1)
            self.shorter.append(-1)
        return self.singles[char]

    def _split(self, word: str) -> list[int]:
        """The pieces of a word, by their ids."""
        sizes, shorter, follows, total = self.sizes, self.shorter, self.follows, len(word)
        longest = [-1] * total
        for end, i in self.automaton.iter(word):  # of those with one start, the longest comes last
            longest[end + 1 - sizes[i]] = i
        found: list[int] = []
        failed = bytearray(total + 1)
        at, last, i = 0, -1, longest[0]
        while True:
            if i < 0 and longest[at] < 0 and not failed[at]:
                i = longest[at] = self._single(word[at])
            while i >= 0:
                end = at + sizes[i]
                if not failed[end]:
                    if last < 0:
                        break
                    pair = last << 32 | i
                    fits = follows.get(pair)
                    if fits is None:
                        if len(follows) >= REMEMBERED_PAIRS:
                            follows.clear()
                        fits = follows[pair] = self._may_follow(self.pieces[last], self.pieces[i])
                    if fits:
                        break
                i = shorter[i]
            if i >= 0:
                found.append(i)
                if end == total:
                    return found
                at, last, i = end, i, longest[end]
            else:
                failed[at] = 1
                i = found.pop()
                at -= sizes[i]
                i = shorter[i]
                last = found[-1] if found else -1

    def _pack(self, word: str) -> bytes:
        ids: list[int] = []
        for i in self._split(word):
            if i < len(self.bytes):
                ids.append(i)
            else:
                ids.extend(self.byte_ids[b] for b in self.pieces[i].encode())
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word[:1] == "\n":
                ids = array("i", [self.byte_ids[10]]).tobytes() + (self._pack(word[1:]) if len(word) > 1 else b"")
            else:
                ids = self._pack(SPACE + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def pack(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers. An empty text has none."""
        if not text:
            return b""
        text = text.replace(" ", SPACE)
        if text[0] != SPACE and SPACE * 2 not in text:
            return b"".join(map(self.__getitem__, text.replace("\n", SPACE + "\n").split(SPACE)))
        words = self.runs.findall(SPACE + text)
        return b"".join([self[w[1:]] if w[0] == SPACE != w[1:2] else self["\n"] if w == "\n" else self._pack(w) for w in words])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.pack(text), np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids. Bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode(errors="replace")


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task."""
    return PieceEncoder(model)


def _encoded(model: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            packed = [encoder.pack(text.as_py() or "") for text in part.columns[-1]]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """The other columns of `docs` and `ids`, the piece ids of the text, without
    begin or end ids. A null or empty text has no ids; columns that clash with
    `ids` are replaced; every row gives one row."""
    kept = [f for f in docs.schema if f.name not in (text, "ids")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "ids array<int>"])
    return docs.select(*[f"`{f.name}`" for f in kept], text).mapInArrow(partial(_encoded, Path(model_path).read_bytes()), schema)


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text of an array of piece ids; null for a null array."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        decode = _encoder(model).decode
        return pd.Series([None if x is None else decode(x.tolist()) for x in rows], dtype=object)

    return decoded(ids)
