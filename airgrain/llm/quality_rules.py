"""Rule-based text quality: measures of each text against a table of thresholds.

Everything is one projection of built-in functions, so Spark reads each text
once and moves none of it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

# Frequent short words of English, German, French and Spanish prose, and the codes of these languages.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that for it as was with by on are this be at from or an "
    "der die und das ist ein eine zu den von mit nicht auf für im "
    "le la les de des et un une du en que qui est dans pour sur pas au "
    "el los las del y por con una para se su como"
).split()


class Rule(NamedTuple):
    """A text passes if ``measure`` lies from ``least`` to ``most``, both included (None: no bound).

    A rule with ``languages`` is not for texts known to be in another language.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


#: What every text must meet.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_ratio", most=0.5))

#: Further thresholds for running text.
TEXT_RULES = (
    Rule("mean_word_chars", least=2, most=14),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.04, languages=STOP_WORD_LANGUAGES),
    Rule("dup_line_ratio", most=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Words of ``text`` as an array: what lies between ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that the array holds twice or more.

    Windows are compared by 64-bit hashes.
    """
    key = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    places = F.transform(words, lambda _, i: F.struct(key(i).alias("key"), i.alias("start")))
    windows = F.sort_array(F.slice(places, F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(0))))

    def repeated(found: Column) -> Column:
        beside = lambda w, i: F.coalesce(F.get(found, i)["key"] == w["key"], F.lit(False))
        twice = F.filter(found, lambda w, i: beside(w, i - 1) | beside(w, i + 1))
        return F.sort_array(F.transform(twice, lambda w: w["start"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(width)), F.lit(width)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return _let(windows, lambda found: _let(repeated(found), covered))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of ``text``; a null text counts as empty, and ratios of nothing are zero."""
    text = F.coalesce(text, F.lit(""))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    stop_words = [*STOP_WORDS, *[w.capitalize() for w in STOP_WORDS]]

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            repeated_window_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop_words))).alias("n_stop_words"),
        )

    def ratios(c: Column) -> Column:
        duplicates = (c["lines"]["all"] - c["lines"]["distinct"]).cast("bigint")
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols")],
            duplicates.alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(c["n_symbols"], c["word_chars"]).alias("symbol_ratio"),
            share(c["n_stop_words"], c["n_words"]).alias("stop_word_ratio"),
            share(duplicates, c["lines"]["all"]).alias("dup_line_ratio"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_word_ratio"),
        )

    return _let(_let(split_words(text), counts), ratios)


def passes(found: Column, rules: tuple[Rule, ...], language: Column) -> Column:
    """The condition that the measures in ``found`` meet all ``rules`` for texts in ``language`` (empty: unknown)."""
    met = F.lit(True)
    for rule in rules:
        within = F.lit(True)
        if rule.least is not None:
            within &= found[rule.measure] >= rule.least
        if rule.most is not None:
            within &= found[rule.measure] <= rule.most
        met &= within | ~language.isin("", *rule.languages) if rule.languages else within
    return met


def apply_rules(
    documents: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = TEXT_RULES
) -> DataFrame:
    """Add struct column ``quality`` to ``documents`` (column ``text``): all measures, ``base_failed`` and ``kept``.

    A text is kept if it meets the base rules and the others. A null or empty
    text has no words and fails. An existing column ``quality`` is replaced.
    Column ``lang``, if there is one, has codes such as ``en`` or ``en-GB``;
    texts without a code are held to the rules of all languages.
    """
    code = F.col("lang").cast("string") if "lang" in map(str.lower, documents.columns) else F.lit("")
    language = F.lower(F.regexp_extract(F.coalesce(code, F.lit("")), "^[A-Za-z]*", 0))

    def verdict(m: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        ratios = ("mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_word_ratio")
        return F.struct(
            *[m[k].alias(k) for k in (*names, *ratios)],
            (~passes(m, base, language)).alias("base_failed"),
            (passes(m, base, language) & passes(m, rules, language)).alias("kept"),
        )

    # Exploding an array of one keeps a later filter from computing the measures a second time.
    verdicts = F.explode(F.transform(F.array(measures(F.col("text"))), verdict))
    others = [documents[c] for c in documents.columns if c.lower() != "quality"]
    return documents.select(*others, verdicts.alias("quality"))
