"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library, without special tokens."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache
from itertools import chain
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KEPT = 800_000
SEPARATOR = "~"
WORDS_AT_ONCE = 64
SIGNS = punctuation  # one run of these is one word to the tokenizer


def _byte_letters() -> dict[int, str]:
    """How vocabulary files write bytes: those that don't print as characters from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printed]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(others)}


def _taken(ids: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words ``numbers``, one after another, and where each ends, after a zero.

    ``ids`` and ``ends`` hold all words in the same form.
    """
    starts = ends[numbers]
    lengths = ends[numbers + 1] - starts
    new_ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(starts - new_ends[:-1], lengths) + np.arange(new_ends[-1])], new_ends


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space, asking it once for each distinct word.

    Letters and the signs after them are encoded apart, so a word with capitals
    or with signs at its end takes the ids of its two parts.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = f" {SEPARATOR} "
        self.separator_ids = self._plain([self.separator])[0]
        # The same model for runs of small letters or of signs, which need no more than to be parted at spaces.
        self.runs = Tokenizer(self.tokenizer.model)
        self.runs.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.byte_letters = _byte_letters() | {ord(" "): " "}
        suffix, vocabulary = self.runs.model.end_of_word_suffix, self.runs.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([""]), np.empty(0, np.uint32), np.zeros(2, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[list[int]]:
        """Encode words many to a text, as a text costs more than its words, and part their ids at separators."""
        if len(self.separator_ids) != 1:
            return self._plain(words)
        out: list[list[int]] = []
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._plain([self.separator.join(g) for g in groups]), strict=True):
            start, mark = 0, self.separator_ids[0]
            for _ in group[1:]:
                end = ids.index(mark, start)
                out.append(ids[start:end])
                start = end + 1
            out.append(ids[start:])
        return out

    def _learn_runs(self, words: np.ndarray) -> None:
        """Keep the ids of words that are a run of small letters or of signs. They part where a token ends a word."""
        groups = [" ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        groups = [g if g.isascii() else g.encode().decode("latin-1").translate(self.byte_letters) for g in groups]
        found = [np.array(e.ids, np.uint32) for e in self.runs.encode_batch_fast(groups, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self._keep(words, ids, ends)
        else:  # the vocabulary doesn't mark ends or lacks some bytes
            self._learn_others(words)

    def _learn_others(self, words: np.ndarray) -> None:
        """Keep the ids of any words."""
        apart = iter(self._plain([w for w in words if SEPARATOR in w]))
        joined = iter(self._joined([w for w in words if SEPARATOR not in w]))
        found = [next(apart if SEPARATOR in w else joined) for w in words]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self._keep(words, np.fromiter(chain.from_iterable(found), np.uint32), ends)

    def _keep(self, words: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        self.known = pa.concat_arrays([self.known, pa.array(words, pa.string())])
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends + len(self.ids)])

    def _ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after another, and where each ends, after a zero."""
        stems = pc.ascii_rtrim(words, SIGNS)
        small = pc.utf8_lower(stems)
        # The tokenizer may see marks instead of letters where a stem isn't in normal form, or has an İ.
        normal = pa.array(np.fromiter((is_normalized("NFC", s) for s in small.to_numpy(zero_copy_only=False)), bool))
        letters = pc.and_not(pc.and_(pc.utf8_is_alpha(small), normal), pc.match_substring(stems, "İ"))
        parted = pc.or_(letters, pc.equal(stems, ""))
        signed = pc.and_(parted, pc.not_equal(stems, words))
        signs = pc.replace_substring_regex(words.filter(signed), f"^.*[^{re.escape(SIGNS)}]", "")
        parts = pa.concat_arrays([pc.if_else(parted, small, words), signs, pa.array([""])]).dictionary_encode()
        which, parted = parts.indices.to_numpy(), parted.to_numpy(zero_copy_only=False)
        pairs = np.full((len(words), 2), which[-1])
        pairs[:, 0] = which[: len(words)]
        pairs[signed.to_numpy(zero_copy_only=False), 1] = which[len(words) : -1]

        numbers = pc.fill_null(pc.index_in(parts.dictionary, value_set=self.known), -1).to_numpy().astype(np.int64)
        is_run = np.ones(len(numbers), bool)
        is_run[pairs[~parted, 0]] = False
        fresh = np.flatnonzero(numbers < 0)
        texts, is_run = parts.dictionary.take(pa.array(fresh)).to_numpy(zero_copy_only=False), is_run[fresh]
        for learn, some in ((self._learn_runs, is_run), (self._learn_others, ~is_run)):
            if some.any():
                numbers[fresh[some]] = len(self.known) + np.arange(some.sum())
                learn(texts[some])
        ids, ends = _taken(self.ids, self.ends, numbers[pairs.ravel()])
        return ids, ends[::2]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids (uint32) of each text; a null text has none."""
        if not texts:
            return []
        if len(self.known) > WORDS_KEPT:
            self._forget()
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
        found = words.flatten().dictionary_encode()
        ids, ends = _taken(*self._ids_of(found.dictionary), found.indices.to_numpy())
        return np.split(ids, ends[np.cumsum(counts)][:-1])


#: How byte-level tokenizers part a text before they join bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer whose ids are in the order of its merges.

    Its vocabulary then serves as ranks for ``tiktoken``, which gives the same
    ids several times faster. Special tokens' texts become their ids, as in the
    ``tokenizers`` library. That library itself encodes the rare texts with runs
    of white space too long for the pattern search of ``tiktoken``.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        as_byte = {letter: b for b, letter in _byte_letters().items()}
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        vocabulary = {w: i for w, i in rules["model"]["vocab"].items() if w not in special}
        ranks = {bytes(map(as_byte.__getitem__, w)): i for w, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids (uint32) of each text; a null text has none."""
        return [self._ids(t or "") for t in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for ``path``, kept from task to task."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of this Python worker for ``path``, kept from task to task."""
    return ByteEncoder(path)
