"""Find licence notices in texts with a positional index of rare licence words.

Each notice is a template: its words, a label, and the key phrase that must
stand in the text. One pass over the texts keeps the places of all template
words. From these come the words' frequencies in the corpus; a template is
looked up by the rarest words of its key phrase, whose places, less the words'
places in the template, must agree on where the template starts. Built-in
functions do all of it, row by row, and no text is moved.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrain.llm.storage import stored

# Words are runs of letters, digits and characters beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RARE_WORDS = 2  # looked up first; the key phrase's other words only where these agree


class Template(NamedTuple):
    """A licence notice; ``key`` must be a part of ``text``, and ``base`` marks the phrases that are counted."""

    label: str
    text: str
    key: str
    base: bool = False


#: Short forms of common notices. No word holds a k: lower-casing turns the Kelvin sign into one.
TEMPLATES = (
    Template("cc-by", "cc by", "cc by", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("mpl", "mozilla public license version 2 0", "mozilla public license"),
)


def _word_places(documents: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, n_words``, ``hits`` (the place and word of each of ``words`` in the text) and ``numbers``.

    ``numbers`` has an entry for each word of the text, its position in
    ``words`` from 1 or else 0, so that the word at a place is found at once.
    """
    text = F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), "^" + NOT_WORD, "")

    def found(all_words: Column) -> Column:
        hits = F.filter(
            F.transform(all_words, lambda w, i: F.when(w.isin(words), F.struct(w.alias("word"), i.alias("place")))),
            lambda hit: hit.isNotNull(),
        )
        listed = F.array(*[F.lit(w) for w in words])
        numbers = F.transform(all_words, lambda w: F.when(w.isin(words), F.array_position(listed, w)).otherwise(0).cast("smallint"))
        # Text that ends in other characters leaves an empty string behind.
        size = F.size(all_words) - F.when(F.element_at(all_words, -1) == "", 1).otherwise(0)
        return F.struct(size.cast("bigint").alias("n_words"), hits.alias("hits"), numbers.alias("numbers"))

    counted = F.explode(F.transform(F.array(F.split(text, NOT_WORD)), found))
    return documents.select(F.col("doc_id"), counted.alias("found")).select("doc_id", "found.*")


def word_weights(places: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each template word, over all documents."""
    per_word = places.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
    counts = {r.word: r.n for r in per_word.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = places.count()
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in words}


def _starts(hits: Column, template: Template, weights: dict[str, float]) -> Column:
    """Places where the template would start, by the words of its key phrase."""
    words, key = template.text.split(), template.key.split()
    first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    by_rarity = sorted(range(first, first + len(key)), key=lambda i: (-weights[words[i]], i))

    def posting(i: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == words[i]), lambda h: h["place"] - i)

    def agreed(starts: Column, places: list[int]) -> Column:
        for i in places:
            starts = F.array_intersect(starts, posting(i))
        return starts

    rare = agreed(posting(by_rarity[0]), by_rarity[1:RARE_WORDS])
    return F.flatten(F.transform(F.array(rare), lambda s: F.when(F.size(s) > 0, agreed(s, by_rarity[RARE_WORDS:])).otherwise(s)))


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence notices in each row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id, n_words, places`` (array of ``label, base, start, length,
    score``, in words from 0, where the key phrase stands in full) and ``score``.
    A place's score is the weight of the template's words that stand where the
    template has them, as a share of the weight of all its words; the text's
    score is the best of them, or zero. A null or empty text has no words and
    no places. Rows that repeat a doc_id keep a row each.
    """
    words = sorted({w for t in templates for w in t.text.split()})
    places = stored(_word_places(documents, words), "license-words")
    weights = word_weights(places, words)

    def matches(template: Template) -> Column:
        own, key = template.text.split(), template.key.split()
        first = next(i for i in range(len(own)) if own[i : i + len(key)] == key)
        total, certain = sum(weights[w] for w in own), sum(weights[w] for w in key)
        others = [i for i in range(len(own)) if not first <= i < first + len(key)]

        def match(start: Column) -> Column:
            # The key phrase's words are known to be there, so a notice without others needs no search.
            has = lambda i: F.get("numbers", start + i) == words.index(own[i]) + 1
            score = sum((F.when(has(i), weights[own[i]]).otherwise(0.0) for i in others), F.lit(certain))
            return F.struct(
                F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), (start + first).alias("start"),
                F.lit(len(key)).alias("length"), F.round(score / total, 6).alias("score"),
            )

        return F.transform(_starts(F.col("hits"), template, weights), match)

    found = F.explode(F.array(F.concat(*[matches(t) for t in templates])))
    best = F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0))
    return places.select("doc_id", "n_words", found.alias("places")).withColumn("score", best)
