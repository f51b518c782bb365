"""SentencePiece ids, spans and normalising against the library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from airgrain.llm.piece_encoding import Normalizer, PieceEncoder, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "   ", " a", "a ", "a  b", "\n\t x", "é ﬁ Ａ①② ｶﾞ", "日本語👩‍👩‍👧", "▁x", "no break", "x​y　z", "ÀÉ é", "word " * 20_000]


def invented_texts():
    rng = random.Random(9)
    return ODD + ["".join(rng.choices("ab  .é①ﬁｶﾞ　\ń日x", k=rng.randint(1, 30))) for _ in range(500)]


def test_pieces_equal_the_librarys_and_cover_the_text(spark):
    rows = [(i, t, 1) for i, t in enumerate(invented_texts())]
    got = {r.doc_id: r for r in encode_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, ids int"), MODEL).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, text, _ in rows:
        ids = library.encode(text or "")
        assert got[i].ids == ids and got[i].decoded == library.decode(ids)
        data = (text or "").encode()
        spans = list(zip(got[i].starts, got[i].ends, strict=True))
        assert b"".join(data[s:e] for s, e in spans) == data
        for (start, end), piece in zip(spans[1:200], ids[1:200]):
            name = library.id_to_piece(piece)
            surface = bytes([int(name[3:5], 16)]) if library.is_byte(piece) else name.encode()
            assert data[start:end].replace(b" ", "▁".encode()) == surface.replace(b" ", "▁".encode())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_normalising_equals_the_librarys(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = Normalizer(spec)
    for text in invented_texts()[1:]:
        normalized, places = own.normalize(text)
        assert normalized.decode() == library.normalize(text), text
        assert len(places) == len(normalized) + 1 and (places[1:] >= places[:-1]).all()


def test_model_encoder_is_offset_preserving_for_plain_words():
    encoder = PieceEncoder(MODEL)
    text = "Plain words here"
    starts, ends = encoder.spans(text, encoder.encode([text])[0])
    assert starts[0] == 0 and ends[-1] == len(text) and (starts[1:] == ends[:-1]).all()


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id bigint, text string"), MODEL).collect() == []
