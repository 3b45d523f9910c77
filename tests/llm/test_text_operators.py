"""Text operators on small made-up rows, odd ones included, against plain Python and the tokenizer libraries."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringside.llm.bpe import build_codec
from ringside.llm.chat import as_tree, escape, format_trees, format_turns, read_turns, unescape
from ringside.llm.jobs import weights_in_turn
from ringside.llm.lexicon import Lexicon, compile_lexicon
from ringside.llm.mixing import mix, mix_table
from ringside.llm.near_duplicates import near_duplicates, one_of_each
from ringside.llm.quality import fit_quality
from ringside.llm.shards import assign_shards
from ringside.llm.simhash import fingerprint, near_fingerprints
from ringside.llm.token_counts import count_tokens
from ringside.llm.topk import top_k
from ringside.llm.toxicity import _coordinates, fit_toxicity

# Made-up texts that try white space, control strings, scripts and lengths.
ODD = ["", None, " ", "a", "  a  b ", "\n", "\n\nab\n c\n\n", "<|endoftext|>", "x <|endoftext|> y<|endoftext|>\nz",
       "tab\tb c\t d", "don't I'll  've 12 3", "日本語 テスト 😀😀", "\x00 a", "a" * 5000, "a b " * 3000, "▁a b▁ c", "a", None]
SCHEMA = "doc_id long, text string, source string, score string, _id string, row string"


def documents(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else None, "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(rng, n):
    return [f"w{x}" for x in rng.integers(0, 100_000, n)]


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, ODD), path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(ODD)}
    assert count_tokens(documents(spark, []), path).count() == 0


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, docs = Tokenizer.from_file(path), documents(spark, ODD)
    codec = build_codec(docs, path, frequent=5)
    encoded = codec.encode(docs)
    got = {r.doc_id: list(r.token_ids) for r in encoded.collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    assert {r.doc_id: r.text for r in codec.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    digest = {r.doc_id: r.decoded_sha256 for r in codec.digest(docs).collect()}
    assert digest[8] == hashlib.sha256(ODD[8].encode()).hexdigest()
    assert build_codec(documents(spark, []), path).encode(documents(spark, [])).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    entries = {w.encode(): [i, i + 1] for i, w in enumerate(["tap", "taps", "top", "tops", "a", "été"])}
    lexicon = Lexicon(compile_lexicon(entries))
    asked = [*entries, b"ta", b"tapss", b"x", b""]
    place = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0, *map(len, asked)]))
    assert [lexicon.ids[lexicon.starts[p]:lexicon.starts[p + 1]].tolist() for p in place[:6]] == list(entries.values())
    assert place[6:].tolist() == [-1] * 4


@pytest.mark.parametrize("fit, column, positive", [(fit_quality, "quality", "plain"), (fit_toxicity, "toxic", "vile")])
def test_classifiers_tell_unseen_texts_apart(spark, fit, column, positive):
    rng = np.random.default_rng(1)
    # Made-up marks stand for bad style, made-up words for insults.
    def text(i):
        words = words_of(rng, 80)
        if column == "quality":
            return " ".join(w if i % 2 else w + "$$$***" for w in words)
        return " ".join(words + (["vileword", "nastyword"] if i % 2 else []))
    docs = documents(spark, [text(i) for i in range(600)] + ["", None])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(401, None), (9999, 1)], f"doc_id long, {column} int")
    score = {r.doc_id: r.score for r in fit(docs, labels).score(docs).collect()}
    assert len(score) == 602 and all(0 <= s <= 1 for s in score.values())
    right = sum((score[i] >= 0.3) == bool(i % 2) for i in range(400, 600))
    assert right >= 190
    assert score[600] == score[601]
    assert fit(docs, labels.where("false")).score(documents(spark, ["x"])).first().score == pytest.approx(0.5)
    assert fit(documents(spark, []), labels).score(documents(spark, [])).count() == 0


def test_toxicity_learns_from_every_word_of_long_texts(spark):
    # Made-up long texts, half of them with a made-up insult, one whose coordinate is among the last.
    insult = next(w for w in (f"vile{i}" for i in range(9999)) if _coordinates(pa.array([w]))[1][0] > 0.98 * 2 ** 20)
    texts = [" ".join([f"d{i}x{k}" for k in range(1700)] + [insult] * (i % 2)) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    score = {r.doc_id: r.score for r in model.score(documents(spark, [insult, "harmless"])).collect()}
    assert score[0] > score[1] + 0.2


def test_near_duplicates_equal_a_brute_force_closure(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", "one two", "one two", "lone words here"]
    for size in (60, 300):
        for _ in range(6):
            base = words_of(rng, size)
            for edits in (0, 0, 1, 2, 3, 5, 9):
                copy = list(base)
                for at in rng.integers(0, size, edits):
                    copy[at] = "edited"
                texts.append(" ".join(copy))
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else Counter()
            for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both, either = sum((bags[a] & bags[b]).values()), sum((bags[a] | bags[b]).values())
            if (texts[a] or "") == (texts[b] or "") or either and both / either >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = near_duplicates(docs)
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates(documents(spark, [])).count() == one_of_each(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(None, "first text"), (None, "second text"), (5, "third text"), (5, "fourth text"), (5, "fourth text"),
            (None, "fifth text"), (7, "fifth text"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, same string")
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == [
        ("", None), ("fifth text", 7), ("first text", None), ("fourth text", 5), ("second text", None), ("third text", 5)]


def test_near_duplicates_are_found_among_texts_on_one_template(spark):
    rng = np.random.default_rng(7)
    # Made-up texts: all share 262 words and are alike at 0.77; two and two share 14 more words and are alike at 0.83.
    template, texts = words_of(rng, 262), []
    for i in range(400):
        pair = [f"p{i}x{k}" for k in range(14)]
        texts += [" ".join(template + pair + [f"o{i}x{side}x{k}" for k in range(24)]) for side in "ab"]
    bags = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts[:3])]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(bags[0], bags[1]) > 0.8 > alike(bags[0], bags[2]) > 0.75
    found = {r.doc_id: r.group_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = np.random.default_rng(3)
    texts = ["x" * int(n) for n in rng.integers(0, 900, 3000)] + ["hot copy " * 20] * 1500 + [None]
    rows = assign_shards(documents(spark, texts), 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id] or "") + 16
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(size) == 10 and max(size.values()) - min(size.values()) <= 2 * 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(documents(spark, []), 10).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(4)
    texts = ["w " * int(n) for n in rng.integers(1, 60, 4000)] + ["", None]
    sources = ["hot" if i % 3 else [None, "b", "c", "d"][i % 4] for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mix_table(docs, weights_in_turn()).collect()
    assert len(rows) == len(texts) and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[sources[r.id]] += r.taken
        target[sources[r.id]] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    again = mix(docs, weights_in_turn())
    assert again.columns == docs.columns
    assert again.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] >= sum(taken.values())
    assert mix_table(documents(spark, []), weights_in_turn()).count() == 0


def test_chats_come_back_from_their_format(spark):
    for text in ["<|", "|>", "<\\|", "<|>", "|\\>", "<|turn a|>b<|end|>\n", "a|", "<", "\\", "<\\<|\\|>>"]:
        assert unescape(escape(text)) == text
        assert read_turns(format_turns([(text, text), ("assistant", text)])[0]) == [(text, text), ("assistant", text)]
    # Made-up trees: 1 branches, 2 is a circle without a root, 3 answers a missing message.
    trees = spark.createDataFrame(
        [(1, 1, None, 0., "user", "q"), (1, 2, 1, 1., "assistant", "bad"), (1, 3, 1, 2., "assistant", "good"),
         (1, 4, 3, 0., "user", "more"), (1, 5, 2, .5, "user", None), (2, 1, 2, 1., "user", "c"), (2, 2, 1, 1., "user", "c"),
         (3, 9, 77, 1., None, "orphan")], "tree long, id long, parent long, score double, role string, text string")
    got = {r.tree: (read_turns(r.formatted), [r.formatted[s.start:s.end] for s in r.spans])
           for r in format_trees(trees).collect()}
    assert got == {1: ([("user", "q"), ("assistant", "good"), ("user", "more")], ["good"]), 3: ([("", "orphan")], [])}
    # All leaves rank, by score, length and id; null trees, text ids and repeated messages have their place.
    odd = spark.createDataFrame([("a" if r.tree == 1 else None, r.id, r.parent, r.score, r.role, r.text, 1) for r in
                                 trees.where("tree <> 2").collect() * 2],
                                "tree string, id long, parent long, score double, role string, text string, rank int")
    every = format_trees(odd, paths=9).orderBy("tree", "rank").collect()
    assert [(r.tree, r.rank, [t for _, t in read_turns(r.formatted)]) for r in every] == [
        (None, 1, ["orphan"]), ("a", 1, ["q", "good", "more"]), ("a", 2, ["q", "bad", ""])]
    turns = spark.createDataFrame([(1, t, "user", f"t{t}") for t in reversed(range(21))] + [(1, 5, "user", "t5")],
                                  "conv_id long, turn long, role string, text string")
    only = format_trees(as_tree(turns)).collect()
    assert [t for _, t in read_turns(only[0].formatted)] == [f"t{t}" for t in sorted([*range(21), 5])]
    assert format_trees(as_tree(turns.where("false"))).count() == 0


def test_fingerprints_and_their_neighbours(spark):
    prints = {r.doc_id: r.fingerprint for r in fingerprint(documents(spark, ODD), ["doc_id"]).collect()}
    assert len(prints) == len(ODD) and prints[3] == prints[16] and prints[0] == prints[1] == 0
    rng = np.random.default_rng(5)
    values = [int(x) for x in rng.integers(-2**63, 2**63, 60)]
    for v in values[:40]:
        flipped = v
        for bit in rng.choice(63, int(rng.integers(1, 6)), replace=False):
            flipped ^= 1 << int(bit)
        values.append(flipped)
    got = {(r.a, r.b) for r in near_fingerprints(
        spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint long")).collect()}
    far = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    assert got == {(a, b) for a in set(values) for b in set(values) if a < b and far(a, b) <= 3} != set()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(1500)]
    vectors += [(1500, None), (1501, [None] * 8), (1502, [float("nan")] * 8), (1503, [float("inf")] * 8), (1504, [1.0])]
    vectors += [(1600 + i, vectors[0][1]) for i in range(9)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = top_k(table, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect()
    held = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in vectors
            if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = [(q, rank + 1, i, s) for q in held if q % 50 == 0 for rank, (s, i) in enumerate(
        sorted(((int(held[q] @ v), i) for i, v in held.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert [tuple(r) for r in rows] == sorted(want)
    assert top_k(table.where("false"), F.col("id") % 50 == 0).count() == 0
