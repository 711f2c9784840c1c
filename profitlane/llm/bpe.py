"""Byte-pair encoding as a streaming transducer, and the incremental way back.

The encoder reads a text through a window and emits tokens once no later input can
change them. Merges never cross the borders of the split pattern, so a word whose end
is in sight is final. For a word longer than that, the sufficient lookahead follows
from the merge list: the next token border lies at most one longest token ahead, so
whatever all token paths into that stretch have in common is final. Both directions
work in memory that does not grow with the text.

The transducer reads the JSON files of byte-level BPE models whose split pattern is
the one below.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .tables import in_slices, map_batches

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A piece starts at each space before something visible; no match of SPLIT spans such a border.
PIECE = re.compile(r" (?=\S)")
WINDOW_CHARS = 1 << 16
#: Strings whose tokens a worker remembers (about 500 bytes each); the memory starts afresh when full.
REMEMBERED = 1 << 17


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, by letter."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, model_json: str):
        model = json.loads(model_json)
        letters, vocab = byte_letters(), model["model"]["vocab"]
        spell = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = {i: spell(t) for t, i in vocab.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for token, i in vocab.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in model["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = len(self.merged)
            self.merged.append(vocab[left + right])
        plain = [b for i, b in self.bytes_of.items() if i not in self.special.values()]
        #: Bytes of each token, by id.
        self.sizes = np.array([len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)])
        #: Bytes that decide where the next token border lies.
        self.lookahead = max(map(len, plain))
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self._endings: set[bytes] | None = None
        self._known: dict[str, bytes] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _merge(self, word: bytes) -> list[int]:
        """Tokens of a whole word: join the earliest merge of the list until none applies."""
        ids, rank, none = [self.byte_ids[b] for b in word], self.ranks.get, len(self.merged)
        found = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            first = min(found)
            if first == none:
                break
            at = found.index(first)
            ids[at:at + 2] = [self.merged[first]]
            del found[at]
            if at:
                found[at - 1] = rank((ids[at - 1], ids[at]), none)
            if at < len(found):
                found[at] = rank((ids[at], ids[at + 1]), none)
        return ids

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side in a word; -1 is the word's start."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) > REMEMBERED:
                self._pairs.clear()
            pair = [left, right] if left >= 0 else [right]
            known = self._merge(b"".join(map(self.bytes_of.__getitem__, pair))) == pair
            self._pairs[left, right] = known
        return known

    def _long_word(self, word: bytes) -> Iterator[int]:
        """Tokens of a long word, each emitted as soon as the lookahead settles it.

        The encoding of every prefix ends in exactly one token that fits its predecessor,
        so the prefixes form a tree; ``last`` holds the final token of each prefix in sight.
        """
        if self._endings is None:
            self._endings = {b[k:] for b in self.id_of for k in range(len(b))}
        last: dict[int, int] = {}
        begin = 0
        for end in range(1, len(word) + 1):
            for size in range(1, end - begin + 1):
                tail = word[end - size:end]
                if tail not in self._endings:
                    break
                token, before = self.id_of.get(tail), end - size
                if token is not None and (before == begin or before in last) and self._fits(last, before, begin, token):
                    last[end] = token
                    break
            if len(last) >= 4 * self.lookahead:
                settled = self._common(last, begin, end)
                for token, border in settled:
                    yield token
                    begin = border
                    self._before = token
                if settled:
                    last = {at: token for at, token in last.items() if at > begin}
        path, at = [], len(word)
        while at > begin:
            path.append(last[at])
            at -= len(self.bytes_of[last[at]])
        yield from reversed(path)
        self._before = -1

    _before = -1

    def _fits(self, last: dict[int, int], before: int, begin: int, token: int) -> bool:
        return self._adjacent(self._before if before == begin else last[before], token)

    def _common(self, last: dict[int, int], begin: int, end: int) -> list[tuple[int, int]]:
        """The path from ``begin`` shared by all prefixes that a next token can continue."""
        shared: list[tuple[int, int]] | None = None
        for at in range(end - self.lookahead + 1, end + 1):
            path = []
            while at > begin:
                path.append((last[at], at))
                at -= len(self.bytes_of[last[at]])
            path.reverse()
            if shared is None:
                shared = path
            same = 0
            while same < min(len(shared), len(path)) and shared[same] == path[same]:
                same += 1
            shared = shared[:same]
            if not shared:
                break
        return shared or []

    def _word(self, word: str) -> bytes:
        """Packed ids of one match of the split pattern."""
        known = self._known.get(word)
        if known is None:
            raw = word.encode()
            if len(raw) > self.lookahead:
                return array("I", self._long_word(raw)).tobytes()
            known = self._known[word] = array("I", self._merge(raw)).tobytes()
        return known

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece as packed little-endian unsigned 32-bit integers."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if piece[1:].isalpha() and piece[0] == " ":
            return self._word(piece)
        parts = self._special.split(piece) if any(map(piece.__contains__, self.special)) else [piece]
        ids = b"".join([self.special[part].to_bytes(4, "little") if part in self.special else b"".join(map(self._word, SPLIT.findall(part))) for part in parts])
        if len(piece) <= self.lookahead:
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> Iterator[bytes]:
        """Packed ids of the text, a window at a time."""
        return (ids for ids, _ in self.windows(text))

    def windows(self, text: str) -> Iterator[tuple[bytes, int]]:
        """Packed ids and number of characters of each window."""
        start, known = 0, self._known.get
        while start < len(text):
            end = start + WINDOW_CHARS
            if end < len(text):
                border = text.rfind(" ", start + 1, end)
                while border > start and text[border + 1].isspace():
                    border = text.rfind(" ", start + 1, border)
                if border <= start:
                    border = next((m.start() for m in PIECE.finditer(text, end)), len(text))
                end = border
            head, *rest = PIECE.split(text[start:end])
            pieces = [head, *[" " + piece for piece in rest]]
            yield b"".join([known(piece) or self._piece(piece) for piece in pieces]), min(end, len(text)) - start
            start = end

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids. A character split over tokens waits for its last byte."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, memoryview(chunk).cast("I"))))
        yield state.decode(b"", final=True)


_models: dict[str, BytePairs] = {}


def model_of(model_json: str) -> BytePairs:
    """The vocabulary of a worker, built once."""
    if model_json not in _models:
        _models[model_json] = BytePairs(model_json)
    return _models[model_json]


def _with_columns(df: DataFrame, of: str, new: dict[str, T.DataType], make, model_json: str) -> DataFrame:
    """``df`` with the ``new`` columns, whose values ``make(model, value)`` gives for column ``of``."""
    shared = df.sparkSession.sparkContext.broadcast(model_json)
    rest = [c for c in df.columns if c not in new]
    schema = T.StructType([*[df.schema[c] for c in rest], *[T.StructField(name, kind) for name, kind in new.items()]])
    arrow = [pa.binary() if isinstance(kind, T.BinaryType) else pa.string() for kind in new.values()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(shared.value)
        for batch in in_slices(batches, 500):
            made = zip(*[make(model, x.as_py()) for x in batch.column(rest.index(of))], strict=True)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, made, arrow)], names=[*rest, *new])

    return map_batches(df.select(*rest), work, schema)


def encode_texts(df: DataFrame, model_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the BPE ids of ``text``, packed as little-endian unsigned 32-bit integers.

    ``model_json`` is the content of the vocabulary's JSON file. A missing or empty text
    has no ids. A column already named like ``ids`` is replaced; all rows stay.
    """
    return _with_columns(df, text, {ids: T.BinaryType()}, lambda m, x: (b"".join(m.encode(x or "")),), model_json)


def decode_ids(df: DataFrame, model_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that the packed ``ids`` spell; missing ids give an empty text.

    Bytes that are no UTF-8 become U+FFFD. A column already named like ``text`` is replaced.
    """
    return _with_columns(df, ids, {text: T.StringType()}, lambda m, x: ("".join(m.decode([x or b""])),), model_json)


def encode_and_decode(df: DataFrame, model_json: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encode_texts``, then ``decode_ids`` on the ids, in one pass that needs a single worker per task."""

    def make(model: BytePairs, x: str | None) -> tuple[bytes, str]:
        packed = b"".join(model.encode(x or ""))
        return packed, "".join(model.decode([packed]))

    return _with_columns(df, text, {ids: T.BinaryType(), decoded: T.StringType()}, make, model_json)
