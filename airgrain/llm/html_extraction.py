"""Extract the main text of web pages with a recurrent labeller, in numpy.

A page is a sequence of blocks. A bidirectional LSTM reads for each block a
vector of its tag path and one of its hashed words, and tells from the whole
sequence whether the block belongs to the article. It learns from pages whose
tags say what they hold, among which further boxes of the usual kinds are laid.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airgrain.llm.html_blocks import Block, page_blocks

# In 541 places no name listed below shares both of its own with names that say the opposite.
PATH_DIM, WORD_DIM, UNITS = 541, 24, 12
CELLS_AT_ONCE = 20_000  # blocks in a batch, padding included

TRAINING_PAGES = 400
TRAINING_CHARS = 100_000  # longer pages are left out of the training sample
TRAINING_STEPS = 700
BATCH = 24

# What tags, and words in their class, id or role, say of a block.
ASIDE_TAGS = ("nav", "footer", "aside", "form", "menu", "dialog", "button", "head", "header")
ASIDE_NAMES = tuple(
    ".nav .navigation .navbar .menu .header .masthead .footer .sidebar .aside .ad .ads .advert .advertisement .sponsored "
    ".banner .promo .cookie .cookies .consent .notice .alert .popup .modal .comment .comments .disqus .reply .share .social "
    ".related .recommended .breadcrumb .breadcrumbs .pagination .newsletter .subscribe .login .signup .search .form .widget "
    ".toolbar .copyright".split()
)
# Tags that say nothing of what a block is for.
PLAIN_TAGS = (
    "p div section h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody tr td th blockquote pre figure figcaption address details "
    "summary center hgroup fieldset span a b i em strong small font code"
).split()
MAIN_TAGS = ("article", "main")
MAIN_NAMES = (".content", ".article", ".post", ".entry", ".story", ".main")


def is_main(path: tuple[str, ...], page_has_main: bool) -> bool:
    """What the path's own words say: in the article and in nothing beside it. An article's header is its own."""
    main = max((i for i, p in enumerate(path) if p in MAIN_TAGS or p in MAIN_NAMES), default=-1)
    aside = [i for i, p in enumerate(path) if p in ASIDE_TAGS or p in ASIDE_NAMES]
    aside = [i for i in aside if not (path[i] == "header" and 0 <= main < i)]
    return not aside and (main >= 0 or not page_has_main)


def _practice_page(blocks: list[Block], texts: list[str], rng: random.Random) -> tuple[list[Block], list[bool]]:
    """The page with some of its article's tags changed to others that mean the same, and with boxes laid in."""
    other = rng.choice([("article",), ("article",), ("main",), ("main", "article"), ("div",), *[("div", n) for n in MAIN_NAMES]])
    outer = ("html", "body") if rng.random() < 0.8 else ()
    out = []
    for block in blocks:
        path = tuple(q for p in block.path for q in (other if p == "article" else (p,)))
        out.append(Block(outer + path[2:] if path[:2] == ("html", "body") else path, block.text))
    has_main = any(p in MAIN_TAGS or p in MAIN_NAMES for b in out for p in b.path)
    labelled = [(b, is_main(b.path, has_main)) for b in out]
    boxes = [(t,) for t in ASIDE_TAGS if t != "head"] + [(rng.choice(("div", "section", "ul", "p")), n) for n in ASIDE_NAMES]
    for _ in range(rng.choice([0, 1, 2, 4])):
        box, at = rng.choice(boxes), rng.randint(0, len(labelled))
        within = labelled[at - 1][0].path[:-1] if at and box != ("header",) and rng.random() < 0.5 else outer
        labelled[at:at] = [(Block(within + box, rng.choice(texts)), False) for _ in range(rng.randint(1, 5))]
    plain = lambda: tuple(rng.choices(PLAIN_TAGS, k=rng.choice((0, 0, 1, 2, 3))))
    text = lambda b: rng.choice(texts) if rng.random() < 0.3 else b.text  # a block's length alone tells little
    return [Block(b.path + plain(), text(b)) for b, _ in labelled], [m for _, m in labelled]


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_DIM, np.float32)
    for name in path:
        # Two places for each name, so that two names rarely share both.
        for salt in (b"a", b"b"):
            vector[zlib.crc32(salt + name.encode()) % PATH_DIM] = 1
    return vector


@lru_cache(maxsize=200_000)
def _word_place(word: str) -> int:
    return zlib.crc32(word.encode()) % WORD_DIM


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row for each block: its path, its hashed words and their number."""
    words = [b.text.split() for b in blocks]
    counts = np.array([len(w) for w in words])
    places = np.fromiter((_word_place(w) for ws in words for w in ws), np.int64, int(counts.sum()))
    hashed = np.bincount(np.repeat(np.arange(len(blocks)), counts) * WORD_DIM + places, minlength=len(blocks) * WORD_DIM)
    hashed = hashed.reshape(-1, WORD_DIM) / (10 * np.maximum(counts, 1)[:, None])
    paths = np.stack([_path_vector(b.path) for b in blocks])
    return np.concatenate([paths, hashed, np.log1p(counts)[:, None] / 10], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """One LSTM forward, one backward, and a logistic layer over both; ``weights`` maps names to arrays."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def untrained(cls, seed: int) -> BlockLabeller:
        rng, inputs = np.random.default_rng(seed), PATH_DIM + WORD_DIM + 1
        weights = {"out": rng.normal(0, 0.3, 2 * UNITS), "out_at": np.zeros(1)}
        for way in ("on", "back"):
            weights[f"{way}_in"] = rng.normal(0, 0.15, (inputs, 4 * UNITS))
            weights[f"{way}_own"] = rng.normal(0, 0.2, (UNITS, 4 * UNITS))
            weights[f"{way}_at"] = np.repeat([0.0, 1.0, 0.0, 0.0], UNITS)
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def _read(self, way: str, x: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """States of one LSTM over ``x`` (place, page, value), which stay zero where a page has no block."""
        w, (n, pages) = self.weights, x.shape[:2]
        given = x.reshape(n * pages, -1) @ w[f"{way}_in"] + w[f"{way}_at"]
        gates, cells = given.reshape(n, pages, -1), np.zeros((n + 1, pages, UNITS), x.dtype)
        states = np.zeros_like(cells)
        for t in range(n) if way == "on" else range(n - 1, -1, -1):
            before, now = (t, t + 1) if way == "on" else (t + 1, t)
            g = gates[t]
            g += states[before] @ w[f"{way}_own"]
            g[:, : 3 * UNITS] = _sigmoid(g[:, : 3 * UNITS])
            np.tanh(g[:, 3 * UNITS :], out=g[:, 3 * UNITS :])
            into, keep, show, new = np.split(g, 4, axis=1)
            cells[now] = (keep * cells[before] + into * new) * real[t]
            states[now] = show * np.tanh(cells[now]) * real[t]
        return {"gates": gates, "cells": cells, "states": states}

    def forward(self, x: np.ndarray, real: np.ndarray) -> dict:
        on, back = self._read("on", x, real), self._read("back", x, real)
        both = np.concatenate([on["states"][1:], back["states"][:-1]], axis=2)
        return {"on": on, "back": back, "both": both, "chance": _sigmoid(both @ self.weights["out"] + self.weights["out_at"])}

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log loss of all blocks."""
        w, v, (n, pages) = self.weights, self.forward(x, real), x.shape[:2]
        error = (v["chance"] - labels) * real[:, :, 0] / real.sum()
        out = {"out": np.einsum("tp,tpu->u", error, v["both"]), "out_at": error.sum(keepdims=True)[0]}
        for way, part in (("on", slice(None, UNITS)), ("back", slice(UNITS, None))):
            gates, cells, states = (v[way][k] for k in ("gates", "cells", "states"))
            back_gates, own = np.zeros_like(gates), np.zeros_like(w[f"{way}_own"])
            state, cell = np.zeros((pages, UNITS), x.dtype), np.zeros((pages, UNITS), x.dtype)
            for t in range(n - 1, -1, -1) if way == "on" else range(n):
                before, now = (t, t + 1) if way == "on" else (t + 1, t)
                into, keep, show, new = np.split(gates[t], 4, axis=1)
                state = (state + error[t][:, None] * w["out"][part]) * real[t]
                shown = np.tanh(cells[now])
                cell = (cell + state * show * (1 - shown**2)) * real[t]
                back_gates[t] = np.concatenate([
                    cell * new * into * (1 - into), cell * cells[before] * keep * (1 - keep),
                    state * shown * show * (1 - show), cell * into * (1 - new**2),
                ], axis=1)
                own += states[before].T @ back_gates[t]
                state, cell = back_gates[t] @ w[f"{way}_own"].T, cell * keep
            flat = back_gates.reshape(n * pages, -1)
            out |= {f"{way}_in": x.reshape(n * pages, -1).T @ flat, f"{way}_own": own, f"{way}_at": flat.sum(0)}
        return out

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, the chance that each block belongs to the article."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            size = max(1, CELLS_AT_ONCE // len(pages[order[-1]]))
            part, order = order[-size:], order[:-size]
            chance = self.forward(*_padded([pages[i] for i in part]))["chance"]
            for k, i in enumerate(part):
                out[i] = chance[: len(pages[i]), k]
        return out

    def main_text(self, pages: list[str | None]) -> list[str]:
        """The article of each page: its blocks in order with an empty line between them."""
        found = [page_blocks(p) for p in pages]
        return [
            "\n\n".join(b.text for b, c in zip(blocks, chances, strict=True) if c > 0.5)
            for blocks, chances in zip(found, self.label(found), strict=True)
        ]


def _padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all blocks by place and page, and 1 where a page has a block."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), PATH_DIM + WORD_DIM + 1), np.float32)
    real = np.zeros((longest, len(pages), 1), np.float32)
    for k, blocks in enumerate(pages):
        x[: len(blocks), k] = block_vectors(blocks)
        real[: len(blocks), k] = 1
    return x, real


def train(pages: list[str], seed: int = 0, steps: int = TRAINING_STEPS) -> BlockLabeller:
    """Fit a labeller by Adam on practice pages made from ``pages``; without pages it stays untrained."""
    labeller, rng = BlockLabeller.untrained(seed), random.Random(seed)
    known = [b[:200] for b in map(page_blocks, pages) if b]
    if not known:
        return labeller
    texts = [b.text for blocks in known for b in blocks]
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in labeller.weights.items()}
    for step in range(1, steps + 1):
        practice = [_practice_page(rng.choice(known), texts, rng) for _ in range(BATCH)]
        x, real = _padded([blocks for blocks, _ in practice])
        labels = np.zeros(real.shape[:2], np.float32)
        for k, (_, main) in enumerate(practice):
            labels[: len(main), k] = main
        for k, g in labeller.gradients(x, real, labels).items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            labeller.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return labeller


def train_on(pages: DataFrame, rows: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit a labeller on at most ``rows`` of ``pages`` (``page_id``, ``html``).

    The sample takes the pages whose hashed page_id is smallest, without those
    of over ``TRAINING_CHARS`` characters, so it has a bounded size on the driver.
    """
    known = pages.select("page_id", "html").where(F.char_length("html") <= TRAINING_CHARS)
    # Ids are chosen first, as each task sends its own first rows to be compared.
    chosen = known.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    sample = known.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    return train([r.html for r in sorted(sample.collect(), key=lambda r: r.page_id)])


def main_text(labeller: BlockLabeller, html: str = "html") -> Column:
    """The article in column ``html`` as text; empty where the page is null or has none."""

    def extract(pages: pd.Series) -> pd.Series:
        parts = (pages.iloc[i : i + 200].tolist() for i in range(0, len(pages), 200))
        return pd.Series([text for part in parts for text in labeller.main_text(part)], dtype=object)

    return F.pandas_udf(extract, StringType())(F.coalesce(F.col(html).cast("string"), F.lit("")))
