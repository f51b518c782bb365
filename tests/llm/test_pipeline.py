"""The corpus pipeline over small stored tables, odd rows included. Its credentials are made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from airgrain.llm import quality_classifier

WORDS = "the of and to in is that river stone bread window garden letter morning paper silver road music table water".split()


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality_classifier, "TRAINING_STEPS", 60)
    rng = random.Random(1)
    texts = {i: " ".join(rng.choices(WORDS, k=200)) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " token = 'abcdef12'", 200: None, 201: "", 202: "short", 203: "### $$$ " * 200}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(range(40)) <= set(kept[1]) <= set(range(40)) | {100, 101}
    assert set(range(40)) <= set(kept[2]) and 100 not in kept[2]
    assert all("abcdef12" not in r.text and r.n_chars == len(r.text) for r in kept[3].values())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(kept[3])
    for i in kept[3]:
        own = [p for p in pieces if p.doc_id == i]
        assert sum(len(np.frombuffer(p.ids, "<u4")) for p in own) == own[0].doc_tokens


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    rng = random.Random(3)
    text = {name: " ".join(rng.choices(WORDS, k=200)) for name in ("a", "b", "c", "d", "e")}
    rows = [(1, "a")] * 30 + [(2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (3, "e")]
    docs = spark.createDataFrame([(i, text[name]) for i, name in rows], "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "e")]
    assert sorted(map(tuple, kept), key=repr) == sorted([(i, text[name]) for i, name in want], key=repr)


def test_columns_of_the_documents_stay_as_they_are(spark):
    rng = random.Random(5)
    names = "doc_id bigint, text string, lang string, quality string, row_id int, document int, component_id int, fingerprint int"
    rows = [(i, " ".join(rng.choices(WORDS, k=200)), "en", f"own {i}", 77, 78, 79, i) for i in range(5)]
    docs = spark.createDataFrame(rows, names)
    for stage in (corpus_pipeline.follow_quality_rules, corpus_pipeline.drop_near_duplicates):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows
