"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A row of tokens is what merging would give exactly if every two neighbours are:
merging the text of both again must give these two.  So a text is covered from
the left with the longest tokens that an Aho-Corasick automaton finds, a token
that doesn't go with the one before gives way to the next shorter one, and where
none is left the last token is taken back.  A bit for each place that led
nowhere keeps every place from being tried twice.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringside.llm.arrow import map_texts

#: SentencePiece writes a space as this character.
MARK = "▁"
#: Words whose tokens a worker remembers, and pairs of tokens; beyond it the memory starts anew.
REMEMBERED = 200_000
#: Bytes that make whole characters.
_CHARACTERS = re.compile(rb"(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|\xED[\x80-\x9F][\x80-\xBF]"
                            rb"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
                            rb"|\xF4[\x80-\x8F][\x80-\xBF]{2})*")
#: Characters from which on a word isn't remembered.
LONG = 100
#: Characters of a text that are encoded together, about.
PART = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """The tokens of a merge-type SentencePiece model."""

    model: bytes
    names: list[str]
    scores: dict[str, float]  # of the tokens that merging can make
    ids: dict[str, int]
    bytes_at: list[int]
    end: int

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read a model file; only merge-type models with byte fallback can be encoded here."""
        with open(os.path.expanduser(path), "rb") as f:
            proto = f.read()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        every = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in every]
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        byte = [i for i in every if model.is_byte(i)]
        if len(byte) != 256:
            raise ValueError(f"{path} has no token for every byte")
        byte.sort(key=lambda i: int(names[i][3:-1], 16))
        return cls(proto, names, {names[i]: model.get_score(i) for i in plain}, {names[i]: i for i in plain}, byte,
                   model.eos_id())


class Encoder:
    """Encodes texts exactly as merging does, remembering the tokens of words."""

    def __init__(self, pieces: Pieces):
        self.scores, self.ids, self.bytes_at = pieces.scores, pieces.ids, pieces.bytes_at
        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=pieces.model).normalize
        # Tokens that merging never makes are no candidates; characters that only stand inside tokens are.
        letters = {c for p in self.ids for c in p}
        self.tokens = sorted(letters.union(p for p in self.ids if self.merge(p) == [p]))
        place = {t: i for i, t in enumerate(self.tokens)}
        self.size = [len(t) for t in self.tokens]
        self.shorter = [next((place[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in place), -1) for t in self.tokens]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.out = [(self.ids[t],) if t in self.ids else self._bytes(t) for t in self.tokens]
        # Words encode apart where no token reaches from one over the mark before the next.
        apart = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids)
        # Nor does a token reach over a character that none holds.
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in letters)
        self.word = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+|[{alone}{MARK}]" if apart else "(?s:.+)")
        self.space = re.compile(f"(?<=[^{MARK}]){MARK}" if apart else "(?!)")
        self.joined: dict[tuple[int, int], bool] = {}
        self.known = _Known(self._encode)

    def merge(self, text: str) -> list[str]:
        """Join the neighbours whose token has the best score, the first of equals, until none make a token."""
        parts = list(text)
        while True:
            pairs = [(self.scores[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            i = -max(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _bytes(self, text: str) -> tuple[int, ...]:
        return tuple(self.bytes_at[b] for b in text.encode())

    def _go_together(self, a: int, b: int) -> bool:
        """Whether merging the text of two tokens gives these two."""
        if len(self.joined) > REMEMBERED:
            self.joined.clear()
        left, right = self.tokens[a], self.tokens[b]
        self.joined[a, b] = self.merge(left + right) == [left, right]
        return self.joined[a, b]

    def _encode(self, text: str) -> tuple[int, ...] | array:
        size, shorter, joined, out, n = self.size, self.shorter, self.joined, self.out, len(text)
        longest = [-1] * (n + 1) if n < LONG else array("i", [-1]) * (n + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - size[token]] = token  # of tokens with one start, the longest ends last
        failed = bytearray((n >> 3) + 1)
        path: list[int] | array = [] if n < LONG else array("i")
        at, last, token = 0, -1, longest[0]
        while at < n:
            if token < 0:  # no token holds this character, so none reaches over it
                last = -1 - ord(text[at])
                path.append(last)
                at += 1
                token = longest[at]
                continue
            end = at + size[token]
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = last < 0 or joined.get((last, token))
                if fits is None:
                    fits = self._go_together(last, token)
                if fits:
                    path.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            if shorter[token] >= 0:
                token = shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = path.pop()
                at -= size[token]
                last = path[-1] if path else -1
        ids = chain.from_iterable([out[t] if t >= 0 else self._bytes(chr(-1 - t)) for t in path])
        return tuple(ids) if n < LONG else array("i", ids)

    def encode(self, text: str) -> array:
        """The ids of any text, without special tokens."""
        text, ids, at = self.normalize(text), array("i"), 0
        while at < len(text):
            cut = self.space.search(text, at + PART)
            end = cut.start() if cut else len(text)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            ids.extend(chain.from_iterable(map(self.known.__getitem__, self.word.findall(text, at, end))))
            at = end
        return ids


_MADE: dict[bytes, Encoder] = {}


def encoder_of(pieces: Pieces) -> Encoder:
    """The process's encoder for a model: tasks that follow one another share what it remembers of words and tokens."""
    if pieces.model not in _MADE:
        _MADE.clear()
        _MADE[pieces.model] = Encoder(pieces)
    return _MADE[pieces.model]


class _Known(dict):
    """Tokens by word; long words aren't kept."""

    def __init__(self, encode: Callable[[str], tuple[int, ...] | array]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...] | array:
        ids = self.encode(word)
        if len(word) < LONG:
            self[word] = ids
        return ids


class Decoder:
    """Turns ids back into text as SentencePiece does."""

    def __init__(self, pieces: Pieces):
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
        self.byte = {i: b for b, i in enumerate(pieces.bytes_at)}
        # A control token inside a text parts the bytes beside it: as this makes no text, they are read one by one.
        self.surface = [b"\xff" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                        else bytes([self.byte[i]]) if i in self.byte else name.replace(MARK, " ").encode()
                        for i, name in enumerate(pieces.names)]
        self.control = {i for i in range(len(pieces.names)) if model.is_control(i)}
        # A model that puts a mark before each text takes it away again.
        self.led = {i for name, i in pieces.ids.items() if name[:1] == MARK} if model.normalize("a") == MARK + "a" else set()

    def text(self, ids: array | np.ndarray | list[int]) -> str:
        """The text of the ids; bytes that make no character become a replacement character each."""
        first, end = 0, len(ids)
        while first < end and ids[first] in self.control:
            first += 1
        while first < end and ids[end - 1] in self.control:
            end -= 1
        ids = ids[first:end]
        try:
            text = b"".join(map(self.surface.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            text = "".join(self._runs(ids))
        return text[1:] if end > first and ids[0] in self.led else text

    def _runs(self, ids: array | np.ndarray | list[int]) -> Iterator[str]:
        """The texts of tokens and of the runs of bytes between them."""
        run = b""
        for i in chain(ids, [None]):
            if i in self.byte:
                run += self.surface[i]
                continue
            while run:
                # What is broken gives a mark for each byte.
                good = _CHARACTERS.match(run)[0]
                yield good.decode() or "�"
                run = run[len(good) or 1:]
            if i is not None and i not in self.control:
                yield self.surface[i].decode()


def encode_pieces(docs: DataFrame, model_file: str, *, end: bool = False, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, token_ids`` for every row, with the model's end id behind them if ``end``.

    Null texts count as empty and have no tokens but the end id.  Strings of
    special tokens inside a text are ordinary text.  Repeated rows give a row
    each, and other columns are left out.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))  # one vocabulary, whatever the data

    def start() -> Callable[[pa.Array], list]:
        encode, last = encoder_of(pieces.value).encode, [pieces.value.end] * end
        return lambda texts: [_lists(encode(t) + array("i", last) for t in texts.to_pylist())]

    return map_texts(docs, start, "token_ids array<int>", id_col=id_col, text_col=text_col)


def decode_pieces(encoded: DataFrame, model_file: str, *, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col, text`` for every row of token ids; null ids give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces.load(model_file))
    slim = encoded.select(F.col(id_col).alias("_id"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces.value)
        for batch in batches:
            texts = [decoder.text(x.values.to_pylist()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["_id", "text"])

    schema = StructType([slim.schema["_id"], *StructType.fromDDL("text string")])
    return slim.mapInArrow(run, schema).withColumnRenamed("_id", id_col)


def piece_digests(docs: DataFrame, model_file: str, *, end: bool = False, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids_sha256, decoded_sha256`` for every row, to compare runs and to prove round trips.

    The ids are hashed as decimals joined by spaces, the text decoded from
    them as UTF-8.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))

    def start() -> Callable[[pa.Array], list]:
        encode, decode, last = encoder_of(pieces.value).encode, Decoder(pieces.value).text, [pieces.value.end] * end
        decimal = [str(i) for i in range(len(pieces.value.names))]

        def digest(texts: pa.Array) -> list:
            made = []
            for text in texts:
                ids = encode(text.as_py()) + array("i", last)
                made.append((len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(decode(ids).encode()).hexdigest()))
            return [list(x) for x in zip(*made)]

        return digest

    return map_texts(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col=id_col,
                     text_col=text_col)


def _lists(rows: Iterator[array]) -> pa.ListArray:
    rows = list(rows)
    flat = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(r, np.int32) for r in rows if r)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(flat, pa.int32()))
