"""Byte-level BPE: whole texts to token ids and back.

The words of the corpus are counted, and the frequent ones are compiled with
their token ids into a minimal acyclic transducer.  Workers memory-map it and
look up all distinct words of a chunk at once; words it doesn't hold go
through the merges of the vocabulary one by one.  Both give exactly the ids
that the vocabulary's own merges give.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringside.llm.arrow import byte_chunks, let_go, map_texts, words
from ringside.llm.lexicon import Lexicon, compile_lexicon
from ringside.session import work_dir

#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words merged by a worker that it remembers; beyond it the memory starts anew.
REMEMBERED = 100_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, by letter.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from code point 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, merges by rank and the special tokens of a byte-level BPE file."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        with open(os.path.expanduser(path), encoding="utf-8") as f:
            spec = json.load(f)
        letters, ids = _byte_letters(), spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class Merger:
    """Splits texts and merges their pieces exactly, many at once, remembering the ids."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, made = np.array(vocabulary.merges or [(0, 0, 0)], np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.rank, self.made = keys[order], order, made.astype(np.int32)
        self.byte = np.zeros(256, np.int32)
        for i, token in reversed(list(enumerate(vocabulary.tokens))):
            if len(token) == 1:
                self.byte[token[0]] = i
        self.special = vocabulary.special
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                 or "(?!)")
        self.split = regex.compile(SPLIT)
        self.known: dict[str, list[int]] = {}

    def learn(self, texts: list[str]) -> None:
        """Merge the pieces of the texts that aren't known yet."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(dict.fromkeys(p for t in texts for chunk in self.cut.split(t) for p in self.split.findall(chunk)
                                 if p not in self.known))
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            raw = [p.encode() for p in part]
            ids, sizes = self._merge(np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw]))
            ids, ends = ids.tolist(), [0, *np.cumsum(sizes).tolist()]
            self.known.update((p, ids[a:b]) for p, (a, b) in zip(part, pairwise(ends)))

    def _merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces given as bytes, one after the other, and their number by piece.

        Each step applies, in every piece, its pair of lowest rank wherever it stands.
        """
        never = len(self.keys)
        ids, owner = self.byte[data], np.repeat(np.arange(len(sizes)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            key = ids.astype(np.int64) << 32
            key[:-1] |= ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), never - 1)
            rank = np.where(self.keys[at] == key, self.rank[at], never)
            rank[np.append(starts[1:], len(ids)) - 1] = never  # the last of a piece has no partner
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            live = best < never
            done.append((owner[~live], ids[~live]))
            ids, owner, rank, best = ids[live], owner[live], rank[live], best[live]
            hit = rank == best
            # Of overlapping pairs (a a a), every second one merges, from the left.
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            first = np.flatnonzero(hit & ((place - run) % 2 == 0))
            ids[first] = self.made[rank[first]]
            stay = np.ones(len(ids), bool)
            stay[first + 1] = False
            ids, owner = ids[stay], owner[stay]
        owner, ids = (np.concatenate([d[k] for d in done] or [np.zeros(0, np.int32)]) for k in (0, 1))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def encode(self, text: str) -> list[int]:
        """The ids of any text; special tokens' strings become their ids."""
        out, at = [], 0
        for hit in [*self.cut.finditer(text), None]:
            for piece in self.split.findall(text[at:hit.start() if hit else len(text)]):
                if piece not in self.known:
                    self.learn([piece])
                out += self.known[piece]
            if hit:
                out.append(self.special[hit[0]])
                at = hit.end()
        return out


def _pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Texts cut before single spaces and line ends between words, where no token reaches over.

    A piece that starts with a line end had it in the text; before any other
    piece but a text's first stood a space.
    """
    return words(pa.compute.replace_substring(texts, "\n", " \n"))


def frequent_words(docs: DataFrame, most: int, *, text_col: str = "text") -> list[str]:
    """The pieces that occur more than once and at least so often that no more than ``most`` remain, counted over all documents."""
    work_dir(docs.sparkSession)
    slim = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def tally(batches):
        for batch in batches:
            for at, n in byte_chunks(batch.column(0)):
                codes, distinct, _ = _pieces(batch.column(0).slice(at, n))
                yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))],
                                                 names=["word", "n"])
        let_go()

    counts = (slim.mapInArrow(tally, "word string, n long").where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))
              .where("n > 1").checkpoint())
    # There are far fewer different counts than words, so that the words are never sorted.
    down = Window.orderBy(F.desc("n"))
    least = (counts.groupBy("n").agg(F.count("*").alias("words")).select("n", F.sum("words").over(down).alias("words"))
             .where(F.col("words") <= most).agg(F.min("n")).first()[0])
    return [] if least is None else counts.where(F.col("n") >= least).select("word").toArrow()["word"].to_pylist()


def _share(spark: SparkSession, flat: np.ndarray) -> str:
    """Write the array below the shared work folder and hand it to every executor, later ones too."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{work_dir(spark).rstrip('/')}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        data = flat.view(np.uint8)
        for at in range(0, len(data), 3 << 18):
            out.write(jvm.java.util.Base64.getDecoder().decode(base64.b64encode(data[at:at + (3 << 18)]).decode()))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


class Codec:
    """Encodes and decodes tables of texts with one vocabulary and one lexicon of frequent words."""

    def __init__(self, spark: SparkSession, vocabulary_file: str, frequent: list[str]):
        vocabulary = Vocabulary.load(vocabulary_file)
        merger = Merger(vocabulary)
        # A held word is one that stood behind a space, or starts with its line end.
        inside = {w: w if w[0] == "\n" else " " + w for w in frequent if not _odd(w)}
        merger.learn(list(inside.values()))
        entries = {w.encode(): merger.encode(text) for w, text in inside.items()}
        del merger, inside
        self.lexicon = _share(spark, compile_lexicon(entries))
        del entries
        let_go()
        self.vocabulary = spark.sparkContext.broadcast(vocabulary)  # one vocabulary, whatever the data

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Function from texts to ``(ids, offsets)``; for use inside a task."""
        merger = Merger(self.vocabulary.value)
        lexicon = Lexicon(np.memmap(SparkFiles.get(self.lexicon), np.int64, "r"))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            codes, distinct, offsets = _pieces(texts)
            raw = distinct.cast(pa.binary())
            ends = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:raw.offset + len(raw) + 1].astype(np.int64)
            place = lexicon.find(np.frombuffer(raw.buffers()[2] or b"", np.uint8), ends)
            # Ids of all distinct pieces one after the other: those held, then those merged here.
            begin, size = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
            held = place >= 0
            begin[held], size[held] = lexicon.starts[place[held]], np.diff(lexicon.starts)[place[held]]
            merged: list[int] = []
            odd = np.zeros(len(raw), bool)

            def add(text: str) -> tuple[int, int]:
                ids = merger.encode(text)
                merged.extend(ids)
                return len(lexicon.ids) + len(merged) - len(ids), len(ids)

            rest = np.flatnonzero(~held)
            pieces = distinct.take(pa.array(rest)).to_pylist()
            odd[rest] = [_odd(p) for p in pieces]
            inside = {int(i): p if p[0] == "\n" else " " + p for i, p in zip(rest, pieces) if not odd[i]}
            # A text's first piece has no space before it; texts with runs of white space are encoded whole.
            first = offsets[:-1]
            whole = np.logical_or.reduceat(odd[codes], first)
            heads = distinct.take(pa.array(codes[first])).to_pylist()
            for i in np.flatnonzero(whole):
                heads[i] = texts[int(i)].as_py()
            merger.learn([*inside.values(), *heads])
            for i, piece in inside.items():
                begin[i], size[i] = add(piece)
            begins, sizes = begin[codes], size[codes]
            for i in np.flatnonzero(whole):
                sizes[offsets[i]:offsets[i + 1]] = 0
            for a, head in zip(first, heads):
                begins[a], sizes[a] = add(head)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])
            pool = np.concatenate([lexicon.ids, np.array(merged, np.int64)])
            return pool[at].astype(np.int32), bounds[offsets]

        return encode

    def encode(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, token_ids`` for every row.  Null and empty texts have no tokens."""
        def start() -> Callable[[pa.Array], list]:
            encode = self.encoder()

            def run(texts: pa.Array) -> list:
                ids, offsets = encode(texts)
                return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]

            return run

        return map_texts(docs, start, "token_ids array<int>", id_col=id_col, text_col=text_col)

    def digest(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, n_tokens, ids_sha256, decoded_sha256`` for every row, to compare runs and to prove round trips.

        The ids are hashed as decimals joined by commas, the text decoded
        from them as UTF-8.
        """
        def start() -> Callable[[pa.Array], list]:
            encode, decode = self.encoder(), Decoder(self.vocabulary.value.tokens)
            decimal = Decoder([b"%d," % i for i in range(len(self.vocabulary.value.tokens))])

            def run(texts: pa.Array) -> list:
                ids, offsets = encode(texts)
                sha = lambda data: hashlib.sha256(data).hexdigest()
                each = [ids[a:b] for a, b in pairwise(offsets)]
                return [np.diff(offsets), [sha(decimal.data(x)[:-1]) for x in each],
                        [sha(decode.text(x).encode()) for x in each]]

            return run

        return map_texts(docs, start, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                         id_col=id_col, text_col=text_col)

    def decode(self, encoded: DataFrame, *, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
        """``id_col, text`` for every row of token ids; null ids give an empty text."""
        slim = encoded.select(F.col(id_col).alias("_id"), F.coalesce(ids_col, F.array().cast("array<int>")).alias("_ids"))

        def run(batches):
            decoder = Decoder(self.vocabulary.value.tokens)
            for batch in batches:
                texts = [decoder.text(x.values.to_numpy()) for x in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["_id", "text"])

        return (slim.mapInArrow(run, f"_id {slim.schema['_id'].dataType.simpleString()}, text string")
                .withColumnRenamed("_id", id_col))


class Decoder:
    """Joins the bytes of tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.binary())

    def data(self, ids: np.ndarray) -> bytes:
        return b"" if not len(ids) else self.tokens.take(pa.array(ids)).buffers()[2].to_pybytes()

    def text(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return self.data(ids).decode("utf-8", "replace")


def _odd(word: str) -> bool:
    """Whether white space at a piece's edges, or an empty piece, ties it to its neighbours."""
    body = word[1:] if word[:1] == "\n" else word
    return not body or body[0].isspace() or body[-1].isspace()


def build_codec(docs: DataFrame, vocabulary_file: str, *, frequent: int = 131_072, text_col: str = "text") -> Codec:
    """A codec whose lexicon holds the most frequent words of the documents, ``frequent`` at most."""
    return Codec(docs.sparkSession, vocabulary_file, frequent_words(docs, frequent, text_col=text_col))
