"""Quality rules and licence notices against plain Python over the same texts."""

from __future__ import annotations

import random
import re

import pytest

from airgrain.llm import license_scan, queries
from airgrain.llm.quality_rules import apply_rules

ODD = [
    None, "", " \t\n", "one", "a b", "a b c", "a b c a b c", "a a a a a a", "x\x0by\x0cz\r\nx", "é\x85è nbsp em",
    "line one\nline one\n\n \nline two\r\nline one\n", "# $ | <tag> 100% & *", "the " * 60, "word " * 30_000,
    "Der Hund und die Katze sind in dem Haus mit der Frau. " * 2 + " ".join(f"wort{i} und der" for i in range(60)),
]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows, marked = {}, set()
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    for starts in windows.values():
        if len(starts) > 1:
            marked |= {s + k for s in starts for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(marked) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(marked), failed


def test_measures_equal_plain_python(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["a", "b", "c ", " ", "\n", "# "], k=rng.randint(0, 400))) for _ in range(300)]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    got = {r.doc_id: r.quality for r in apply_rules(documents).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(q[n] for n in names) for i, q in got.items()} == {i: plain_measures(t) for i, t, _ in rows}
    assert not any(q.kept for q in got.values() if q.base_failed)
    assert got[len(ODD) - 1].kept and not got[12].kept


def test_stop_words_are_asked_only_of_languages_that_have_a_list(spark):
    nouns = "река камень хлеб окно сад письмо утро бумага серебро дорога музыка стол вода".split()
    rng = random.Random(8)
    text = " ".join(rng.choices(nouns, k=150))
    rows = [("ru", text), ("ru-RU", text), ("en", text), ("EN-gb", text), (None, text), ("ru", "### " * 5 + text[:20]), ("ru", "$$ " + text.replace(" ", " $$ "))]
    kept = apply_rules(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert [r.quality.kept for r in kept] == [True, True, False, False, False, False, False]


def test_rules_are_applied_once_when_filtered(spark):
    kept = apply_rules(spark.createDataFrame([(1, "a")], "doc_id bigint, text string")).where("quality.kept")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 1


BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_notices(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for p, label in BASE.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_notices_equal_plain_python(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["cc", "by", "CC-BY", "nc", "General", "PUBLIC license", "license", "all rights", "reserved.", "é", "x", "\n", "apache License, Version 2.0"]
    texts = ODD + [" ".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(400)] + ["CC_BY", "ccéby cc by"]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, places int").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: plain_notices(t) for i, t, _ in rows}
    for r in got.values():
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_whole_notices_score_one(spark):
    texts = [f"x y {t.text.upper()}!" for t in license_scan.TEMPLATES]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for r in got:
        assert r.score == 1 and license_scan.TEMPLATES[r.doc_id].label in {p.label for p in r.places}


def test_empty_table_has_no_notices(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("notice", ["All rights reserved. ", "Licensed under the Apache License, Version 2.0. "])
def test_a_notice_repeated_very_often(spark, notice):
    import time

    times = []
    for n in (4_000, 16_000):
        docs = spark.createDataFrame([(1, notice * n)], "doc_id bigint, text string")
        start = time.perf_counter()
        (row,) = license_scan.scan_licenses(docs).collect()
        times.append(time.perf_counter() - start)
        assert len(row.places) == n and {p.score for p in row.places} == {1.0}
    assert times[1] < 8 * times[0] + 2
