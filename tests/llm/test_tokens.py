"""Token-id files and packing: ids against the tokenizer itself, exact round trips, limits."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from airgrain.llm import packing, token_files
from airgrain.llm.token_ids import ByteEncoder, WordEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b\n\nc", "tab\there\x1cthere\x85x", "Ελλάς ΟΔΟΣ İstanbul ß",
    "it's we'll 'tis a'll", "é x ́y", " nbsp   em", "no\x00null", "<|endoftext|> x<|endoftext|>y <|startoftext|>",
    "a~b ~ ~~ !~ x~", "日本語 テスト 👩‍👩‍👧 ok", "x" * 3000, "12 345,6 $$$ ###", "The the THE the. The, the., tHe.. ΟΔΟΣ. İS, ß. İ. ., , .", "The quick brown fox. " * 400,
]


@pytest.mark.parametrize(("path", "kind"), [(WORDS, WordEncoder), (BYTES, ByteEncoder)])
def test_ids_equal_the_tokenizers(path, kind):
    rng = random.Random(1)
    letters = "ab c d~~\n\t'sé.,!1  ΣİX  "
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]
    plain = Tokenizer.from_file(path)
    encoder = kind(path)
    for part in (texts[:700], texts[700:], texts):
        for text, ids in zip(part, encoder.encode(part), strict=True):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_letters_with_signs_after_them_need_only_the_model():
    text = "fox Fox### fox!! (\n... ÜBER über&&& ?! ΟΔΟΣ."
    encoder, plain = WordEncoder(WORDS), Tokenizer.from_file(WORDS)
    encoder.tokenizer = None
    assert encoder.encode([text, None])[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.known.to_pylist()) == sorted(["", "fox", "über", "οδοσ", "###", "!!", "(", "...", "&&&", "?!", "."])


def test_ids_of_letters_that_the_tokenizer_takes_apart():
    texts = ["\u0958. a\u0958, \ufb2a!", "\u212b. \u1f71, I\u0307. \u0130.", "\uf900. \u1100\u1161."]
    plain = Tokenizer.from_file(WORDS)
    for text, ids in zip(texts, WordEncoder(WORDS).encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize(("path", "kind"), [(WORDS, WordEncoder), (BYTES, ByteEncoder)])
@pytest.mark.parametrize("run", [" ", "\n", "\t \n", "ab", "-"])
def test_ids_of_very_long_runs(path, kind, run):
    text = "a" + run * (900_000 // len(run) if run.isspace() else 50_000) + "b"
    short, ids = kind(path).encode(["a b", text])
    plain = Tokenizer.from_file(path)
    assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
    assert short.tolist() == plain.encode("a b", add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["words", "run", "random", "one", "none"])
def test_grammar_round_trip_and_random_access(kind):
    rng = np.random.default_rng(5)
    phrases = [rng.integers(0, 70_000, n) for n in (2, 3, 5, 9)]
    ids = {
        "words": np.concatenate([phrases[i] for i in rng.integers(0, 4, 4000)]), "run": np.full(5000, 7),
        "random": rng.integers(0, 50_000, 3000), "one": np.array([3]), "none": np.array([], int),
    }[kind]
    grammar = token_files.compress(ids)
    assert token_files.expand(grammar).tolist() == ids.tolist()
    if kind in ("words", "run"):
        assert len(grammar.sequence) < len(ids) / 2
    for start in range(0, len(ids), 577):
        assert token_files.expand(grammar, start, min(start + 13, len(ids))).tolist() == ids[start : start + 13].tolist()


def test_a_pair_that_shortens_a_block_by_two_percent_gets_a_rule():
    ids = np.arange(10, 6010).reshape(60, 100)
    ids[:, :4] = [1, 2, 1, 2]
    grammar = token_files.compress(ids.ravel())
    assert [1, 2] in grammar.rules.tolist() and len(grammar.sequence) <= 6000 - 120


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    texts = [*ODD, *ODD]
    rows = [(None if i == 3 else 5 if i in (5, 6) else i * 7 % 43, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(3)
    path = str(tmp_path / "files")
    token_files.write_token_files(documents, path, WORDS, end_id=2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(WORDS)
    ids = lambda t: [*plain.encode(t or "", add_special_tokens=False).ids, 2]
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])), strict=True):
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids(text))
        at += len(ids(text))


def test_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path, WORDS, end_id=2)
    assert token_files.read_token_files(spark, path).collect() == []


@pytest.mark.parametrize("limits", [{}, {"max_segments": 3}, {"max_tokens": 64, "max_segments": 5, "max_loss_tokens": 40, "prompt_tokens": "length"}])
def test_packing_covers_every_token_once_within_limits(spark, limits):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta", "x1", "."], k=rng.randint(0, 900))) for _ in range(900)]
    rows = [(None if i == 0 else i, t, rng.choice([None, 0, 3, 50])) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(2)
    got = packing.pack(documents, BYTES, end_id=0, **limits).collect()
    plain, by_doc, by_sequence = Tokenizer.from_file(BYTES), {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, _ in rows:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(want)}
    size = limits.get("max_tokens", 1024)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        total = sum(p.length for p in pieces)
        assert total <= size and total & (total - 1) == 0
        assert len(pieces) <= limits.get("max_segments", 64)
        assert sum(p.loss_tokens for p in pieces) <= limits.get("max_loss_tokens", size)


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), BYTES, end_id=0).collect() == []
