"""The quality network and the page labeller: derivatives, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from airgrain.llm import html_extraction, quality_classifier
from airgrain.llm.html_blocks import page_blocks

SENTENCES = ["the cat sat on a mat.", "we saw the sea and the sun.", "rain is on the way to us.", "a bird sang in the tree."]


def invented_text(rng, good):
    lines = [" ".join(rng.choices(SENTENCES, k=4)) for _ in range(rng.randint(1, 30))]
    if not good:
        lines.insert(rng.randint(0, len(lines)), " ".join(w + "$$$ ###" for w in rng.choice(SENTENCES).split() * 12))
    return "\n".join(lines)


def numeric_derivatives(loss, weights, found, tolerance):
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        for place in rng.integers(0, values.size, 4):
            was, step = values.flat[place], 1e-5
            values.flat[place] = was + step
            up = loss()
            values.flat[place] = was - step
            down = loss()
            values.flat[place] = was
            assert found[name].flat[place] == pytest.approx((up - down) / (2 * step), abs=tolerance), name


def log_loss(chance, labels):
    return -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))


def test_byte_network_derivatives():
    rng = random.Random(1)
    texts = [invented_text(rng, i % 2).encode() for i in range(6)] + [b"", b"x" * 129]
    labels, weights = np.array([0, 1] * 4, float), np.arange(1, 9.0)
    network = quality_classifier.ByteNetwork.untrained(3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    found = network.gradients(texts, labels, weights)
    loss = lambda: (log_loss(network.scores(texts), labels) * weights).sum() / weights.sum()
    numeric_derivatives(loss, network.weights, found, 1e-5)


def test_quality_network_finds_poor_stretches_in_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "TRAINING_STEPS", 120)
    rng = random.Random(2)
    rows = [(i, invented_text(rng, i % 3 > 0), 0.5) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(3, None)], "doc_id bigint, quality int")
    network = quality_classifier.train_on(documents, labels)
    scored = documents.withColumn("score", quality_classifier.quality_score(network))
    held_out = scored.where(quality_classifier.held_out(scored["doc_id"])).collect()
    assert len(held_out) > 80
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held_out]) > 0.95


def test_a_texts_score_does_not_depend_on_its_neighbours():
    network = quality_classifier.ByteNetwork.untrained(4)
    texts = [b"", b"a", b"word " * 50_000, b"x" * 128, b"y" * 300]
    together = network.scores(texts)
    assert together == pytest.approx([network.scores([t])[0] for t in texts], abs=1e-6)
    assert ((together >= 0) & (together <= 1)).all()


def test_scores_of_odd_rows_without_labels(spark):
    documents = spark.createDataFrame([(None, None), (1, ""), (1, "a")], "doc_id bigint, text string")
    network = quality_classifier.train_on(documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert all(0 <= r[0] <= 1 for r in documents.select(quality_classifier.quality_score(network)).collect())


def invented_page(rng, paragraphs):
    body = "".join(f"<p>{p}" + rng.choice(["</p>", ""]) for p in paragraphs)
    return (
        f"<html><head><title>t</title><style>p {{}}</style></head><body><nav><ul><li><a href='/'>{rng.choice(SENTENCES)}</a></ul></nav>"
        f"<!-- <p>no</p> --><div class='ad'>{rng.choice(SENTENCES)}</div><article><h1>Title</h1>{body}</article>"
        f"<footer>&copy; {rng.choice(SENTENCES)}</footer>"
    )


def test_labeller_derivatives():
    rng = random.Random(5)
    pages = [page_blocks(invented_page(rng, rng.choices(SENTENCES, k=k))) for k in (1, 4)]
    x, real = (v.astype(float) for v in html_extraction._padded(pages))
    labels = np.random.default_rng(1).integers(0, 2, x.shape[:2]).astype(float)
    labeller = html_extraction.BlockLabeller.untrained(2)
    labeller.weights = {k: v.astype(float) for k, v in labeller.weights.items()}
    found = labeller.gradients(x, real, labels)
    loss = lambda: (log_loss(labeller.forward(x, real)["chance"], labels) * real[:, :, 0]).sum() / real.sum()
    numeric_derivatives(loss, labeller.weights, found, 1e-4)


def test_articles_come_out_whole(spark):
    rng = random.Random(6)
    articles = {i: [f"{rng.choice(SENTENCES)} {i} {k}" for k in range(rng.randint(1, 12))] for i in range(200)}
    rows = [(i, invented_page(rng, a), "x") for i, a in articles.items()] + [(900, None, "x"), (901, "", "x"), (901, "", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    labeller = html_extraction.train_on(pages, rows=60)
    got = pages.select("page_id", html_extraction.main_text(labeller).alias("text")).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == {i: "\n\n".join(["Title", *a]) for i, a in articles.items()} | {900: "", 901: ""}
    other = (
        "<header><p>Site name</p></header><main><h2>Head</h2><div>One &amp; two<br>three &lt;b&gt; <b>fo</b>ur</div></main>"
        "<aside><p>See also</p></aside><form><label>Your mail</label></form><section class='comments'><p>Nice one!</p></section>"
    )
    assert labeller.main_text([other]) == ["Head\n\nOne & two three <b> four"]


def test_blocks_of_broken_pages():
    text = lambda html: [b.text for b in page_blocks(html)]
    assert text("a < b <p x='1>2'>c &amp; d<p>e\n\t f&nbsp;g<script>no</script>") == ["a < b", "c & d", "e f g"]
    assert text("<ul><li>a<ul><li>b</ul><li>c</ul></div></div>d<!-- open") == ["a", "b", "c", "d"]
    assert text("<p>" * 3000 + "deep") == ["deep"]
    assert page_blocks("<div class='x-Y1' id=main><i>t")[0].path == ("div", ".x", ".y", ".main", "i")


def test_only_whole_names_and_closed_elements_are_left_out():
    page = (
        "<article><p>One <svg class='a>b' /> two</p><svg-icon>star</svg-icon><p>three</p><title-card><p>four</p></title-card>"
        "<select-menu/><p>five</p><svg><text>no</text></svg ><SVG/><script>no</script\n><p>six</p></article>"
    )
    assert [b.text for b in page_blocks(page)] == ["One two", "star", "three", "four", "five", "six"]


def test_tags_that_never_end():
    import time

    start = time.perf_counter()
    for tail in ("<a " * 350_000, "<svg " * 200_000, "<script " * 120_000, "</p " * 250_000, '<a b="' * 170_000):
        first, *_ = page_blocks("<p>Before it.</p>" + tail)
        assert first.text == "Before it."
    assert time.perf_counter() - start < 5
    assert [b.text for b in page_blocks("<p>Shown.</p> also <!-- hidden")] == ["Shown.", "also"]
    assert [b.text for b in page_blocks("<p>Shown.</p><!-- hidden <b> and more")] == ["Shown."]
    assert [b.text for b in page_blocks("<p>Shown.</p><script>if (a > b) then")] == ["Shown."]
    assert [b.text for b in page_blocks("a < b")] == ["a < b"]


def test_long_texts_are_scored_in_ranges(monkeypatch):
    rng = np.random.default_rng(4)
    network = quality_classifier.ByteNetwork.untrained(2)
    texts = [rng.integers(0, 256, n, np.uint8).tobytes() for n in (5, 1280, 1281, 2560, 9_999, 40_000)]
    whole = network.scores(texts)
    monkeypatch.setattr(quality_classifier, "BYTES_AT_ONCE", 10 * 128)
    assert np.allclose(network.scores(texts), whole, atol=1e-6)
