"""Tokenizes texts word by word, each distinct word once.

For tokenizers that drop white space and never join characters across it, the
tokens of a text are those of its words in turn. Texts repeat their words, so
a batch is reduced to its distinct words with Arrow and only those that the
process has not met before go to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20  # of text that is split at a time
REMEMBERED_WORDS = 1_000_000
PROBE = ("a b", "Ab,\tc d's\n\n12 e.", " éA!?  <x>. ", "a|> <| b; B")
# Stops after a Latin letter or digit at the end of a word. U+0130 is left out: its lower case ends in
# a combining dot, which tokenizers keep together with the stops.
STOP = r"([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([.,;:!?]+)([ \t\n\r\f\v]|$)"


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer in ``path``; raises if white space or the case of A-Z matters to it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    for text, tidy in zip(PROBE, tidy_texts(pa.array(PROBE), tokenizer).to_pylist(), strict=True):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        if whole != [i for word in tidy.split() for i in tokenizer.encode(word, add_special_tokens=False).ids]:
            raise ValueError(f"{path}: tokens depend on white space or case, so words can't be tokenized one by one")
    return tokenizer


def tidy_texts(texts: pa.Array, tokenizer) -> pa.Array:
    """The texts with fewer distinct words and the same tokens: lower case, and stops as words of their own.

    Texts in which a change of case might make or break a special token stay as they are.
    """
    tidy = pc.ascii_lower(pc.replace_substring_regex(texts, pattern=STOP, replacement=r"\1 \2\3"))
    for token in tokenizer.get_added_tokens_decoder().values():
        tidy = pc.if_else(pc.match_substring(texts, token.content, ignore_case=True), texts, tidy)
    return tidy


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Runs of rows of about ``limit`` bytes, longer only for a single text; null is an empty text."""
    texts = pc.fill_null(texts, "")
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    yield from (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(start of each text's words and the end of all, number of each word, distinct words)."""
    found = pc.ascii_split_whitespace(texts)
    starts = found.offsets.to_numpy().astype(np.int64)
    numbered = found.flatten().dictionary_encode()
    return starts - starts[0], numbered.indices.to_numpy().astype(np.int64), numbered.dictionary


class WordTokens:
    """Token ids of words, remembered up to a number of words."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # number of each word
        self.ends, self.flat = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _new_ids(self, words: list[str]) -> list[list[int]]:
        # A lower-case ASCII word is left alone by every step before the model.
        plain, model = [w.isascii() and w.isalpha() and w.islower() for w in words], self.tokenizer.model
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w)] if p else next(others).ids for w, p in zip(words, plain, strict=True)]

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known = self.known
        numbers = np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            new = [words[i] for i in missing]
            ids = self._new_ids(new)
            numbers[missing] = np.arange(len(known), len(known) + len(new))
            known.update(zip(new, numbers[missing].tolist(), strict=True))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids])])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32)])
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, how many each text has)."""
        starts, numbers, words = split_words(tidy_texts(texts, self.tokenizer))
        numbers = self._numbers(words.to_pylist())[numbers]
        begin, each = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        end = np.cumsum(each)
        total = int(end[-1]) if len(end) else 0
        out = self.flat[np.repeat(begin - (end - each), each) + np.arange(total)]
        return out, np.diff(np.concatenate([[0], end])[starts])


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One memory of words for each tokenizer and process."""
    return WordTokens(path)


def cut_texts(texts: pa.Array, gap: str, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(row, first character, text) of runs of rows as in ``pieces``, with longer texts cut after a character in ``gap``."""
    row = 0
    for piece in pieces(texts, limit):
        text, start = piece[0].as_py(), 0
        while len(text) - start > limit:
            end = start + limit
            while end < len(text) and text[end - 1] not in gap:
                end += 1
            yield np.array([row]), np.array([start]), pa.array([text[start:end]])
            start = end
        first = pa.array([text[start:]])
        yield np.arange(row, row + len(piece)), np.array([start] + [0] * (len(piece) - 1)), pa.concat_arrays([first, piece.slice(1)]) if start else piece
        row += len(piece)
