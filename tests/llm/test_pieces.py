"""SentencePiece encoding and decoding against the library, on made-up texts."""

import os
import random

import pytest
import sentencepiece

from ringside.llm.pieces import Decoder, Encoder, Pieces, decode_pieces, encode_pieces, encoder_of, piece_digests

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "  two  spaces ", "▁ mark ▁▁x", "<s> </s> <0x0A>", "line\n\n\tend\r\n", "a" * 70, "日本語🎉é́\0", "xyz" * 400]


@pytest.fixture(scope="module")
def coder():
    pieces = Pieces.load(MODEL)
    return Encoder(pieces), Decoder(pieces), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_librarys(coder):
    encoder, decoder, library = coder
    rng = random.Random(2)
    letters = "aaabcdeeilnorst  ▁.,\n<>0é日🎉́"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text)
        assert decoder.text(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(coder):
    _, decoder, library = coder
    rng = random.Random(3)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, 259, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(rng.randint(0, 8))]
        assert decoder.text(ids) == library.decode(ids)


def test_tables_with_odd_rows(spark, coder):
    library = coder[2]
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, None, TEXTS[2]])] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = encode_pieces(docs, MODEL, end=True)
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {i: library.encode(t or "", add_eos=True) for i, t, _ in rows}
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, MODEL).collect()}
    assert decoded == {i: library.decode(library.encode(t or "")) for i, t, _ in rows}
    assert {r.doc_id: r.n_tokens for r in piece_digests(docs, MODEL).collect()} == {
        i: len(library.encode(t or "")) for i, t, _ in rows}
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_tasks_of_a_process_share_their_encoder():
    assert encoder_of(Pieces.load(MODEL)) is encoder_of(Pieces.load(MODEL))
