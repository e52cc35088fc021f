"""Finds license notices in documents by patience alignment.

A stretch of text and a template are anchored on the words that occur once in
each. The longest run of anchors in the same order is kept and the gaps between
them are aligned in the same way, which gives how much of the template the text
covers, whatever was inserted or changed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from marketlens.llm.license_templates import NOTICES
from marketlens.llm.words import pieces

LEAST_COVERAGE = 0.9
NO_WORD = r"[^0-9a-z\x{80}-\x{10FFFF}]+"
# Words that mean the same in a notice.
SAME = {
    **dict.fromkeys(("available", "distributed", "licenced", "offered", "provided", "published", "released"), "licensed"),
    "licence": "license", "licences": "licenses", "derivs": "derivatives", "noderivs": "noderivatives",
}
OPENING_SLACK = 8  # words that may stand between the opening words of a notice and the license's name, besides as many as it has
SPDX_ID = r"\(*[\w.+:-]*[\w+]\)*"
SPDX_LINE = re.compile(
    rf"(?<![0-9A-Za-z\x80-\U0010FFFF])(?i:SPDX-License-Identifier):[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
)


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs of places (in the text, in the template) with equal words, in ascending order."""
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        times, own = Counter(text[a:b]), Counter(template[c:d])
        place = {template[j]: j for j in range(c, d)}
        anchors = [(i, place[text[i]]) for i in range(a, b) if times[text[i]] == 1 and own[text[i]] == 1]
        if anchors := _longest_rising(anchors):
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(found)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise."""
    ends, last, before = [], [], []
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before.append(last[at - 1] if at else None)
        ends[at:], last[at:] = [j, *ends[at + 1 :]], [n, *last[at + 1 :]]
    n, chosen = last[-1] if last else None, []
    while n is not None:
        chosen.append(pairs[n])
        n = before[n]
    return chosen[::-1]


def _crowded(hits: np.ndarray, size: int, need: int) -> np.ndarray:
    """Numbers of the hits that start a stretch of twice ``size`` words with ``need`` hits or more."""
    return np.flatnonzero(np.searchsorted(hits, hits + 2 * size) - np.arange(len(hits)) >= need)


def split_plain(texts: pa.Array) -> pa.ListArray:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; empty strings may stand at the ends."""
    return pc.split_pattern_regex(pc.ascii_lower(texts), NO_WORD)


def _words(text: str) -> list[str]:
    return [SAME.get(w, w) for w in split_plain(pa.array([text], pa.string()))[0].as_py() if w]


class Match(NamedTuple):
    words: int
    coverage: float
    first: int
    last: int
    own: int  # from here to last, no other notice counts; opening words may serve several names
    name: str


class Template:
    """A notice's words as numbers; those from ``name_at`` to ``name_end`` must stand unbroken in a text."""

    def __init__(self, name: str, parts: list[list[int]], least: float):
        self.name, self.words = name, [w for part in parts for w in part]
        self.named = len(parts) == 3
        self.name_at, self.name_end = (len(parts[0]), len(parts[0]) + len(parts[1])) if self.named else (0, 0)
        self.size, self.need = len(self.words), int(np.ceil(least * len(self.words)))
        self.distinct, self.times = np.unique(self.words, return_counts=True)

    def find(self, text: np.ndarray) -> Iterator[Match]:
        """The template's matches in a text, which do not overlap."""
        return self._by_name(text) if self.named else self._by_crowd(text)

    def _match(self, pairs: list[tuple[int, int]], own: int) -> Match:
        return Match(len(pairs), len(pairs) / self.size, pairs[0][0], pairs[-1][0], own, self.name)

    def _by_name(self, text: np.ndarray) -> Iterator[Match]:
        name, after = self.words[self.name_at : self.name_end], -1
        before, behind = self.words[: self.name_at], self.words[self.name_end :]
        starts = np.flatnonzero(text[: max(0, len(text) - len(name) + 1)] == name[0])
        for k, word in enumerate(name):
            starts = starts[text[starts + k] == word]
        for start in starts.tolist():
            if start <= after:
                continue
            end = start + len(name)
            ahead = _align_near(text[max(0, start - 2 * len(before) - OPENING_SLACK) : start][::-1].tolist(), before[::-1])
            pairs = [(start - 1 - i, len(before) - 1 - j) for i, j in reversed(ahead)]
            pairs += [(start + k, self.name_at + k) for k in range(len(name))]
            pairs += [(end + i, self.name_end + j) for i, j in _align_near(text[end : end + 2 * len(behind) + OPENING_SLACK].tolist(), behind)]
            if len(pairs) >= self.need:
                after = pairs[-1][0]
                yield self._match(pairs, start)

    def _by_crowd(self, text: np.ndarray) -> Iterator[Match]:
        after, hits = -1, np.flatnonzero(np.isin(text, self.distinct))
        for n in _crowded(hits, self.size, self.need):
            first = int(hits[n])
            if first <= after:
                continue
            stretch = text[first : first + 2 * self.size]
            if np.minimum(np.bincount(stretch, minlength=self.distinct[-1] + 1)[self.distinct], self.times).sum() < self.need:
                continue
            pairs = align(stretch.tolist(), self.words)
            if len(pairs) < self.need:
                continue
            # The stretch may end before the notice does, so it is laid around the middle of what was found.
            i, j = pairs[len(pairs) // 2]
            start = max(after + 1, first + i - 2 * j)
            around = align(text[start : first + i + 2 * (self.size - j)].tolist(), self.words)
            pairs = [(start + i, j) for i, j in around] if len(around) >= len(pairs) else [(first + i, j) for i, j in pairs]
            after = pairs[-1][0]
            yield self._match(pairs, pairs[0][0])


def _align_near(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Align the template with the beginning of the text, taking more of the text only where that covers more."""
    best, size = [], len(template)
    while template and len(best) < len(template):
        best = max(best, align(text[:size], template), key=len)
        if size >= len(text):
            break
        size *= 2
    return best


def spdx_lines(text: str) -> Iterator[Match]:
    """The SPDX-License-Identifier lines of a text, named by the expression that they give."""
    at = words = 0
    for line in SPDX_LINE.finditer(text):
        between = split_plain(pa.array([text[at : line.start()]], pa.string()))[0].as_py()
        words += sum(map(bool, between)) + (at == 0 < line.start() and not between[0])  # an empty string at the start counts
        size = len(_words(line.group()))
        yield Match(size, 1.0, words, words + size - 1, words, " ".join(line.group(1).split()))
        at, words = line.end(), words + size


class Scanner:
    """Finds notices in texts. ``notices`` maps names to a template text or several."""

    def __init__(self, notices: dict[str, str | list[str]], least: float = LEAST_COVERAGE):
        split = [
            (name, [_words(part) for part in re.split(r"[{}]", text, maxsplit=2)])
            for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)
        ]
        split = [(name, parts) for name, parts in split if any(parts)]
        known = sorted({w for _, parts in split for part in parts for w in part} | {"spdx"})
        number = {w: i for i, w in enumerate(known)}
        self.spdx, self.unknown = number["spdx"], len(known)
        self.templates = [Template(name, [[number[w] for w in part] for part in parts], least) for name, parts in split]
        same = {w: number[s] for w, s in SAME.items() if s in number and w not in number}
        self.vocabulary = pa.array([*known, *same], pa.string())
        self.numbers = np.array([*range(len(known)), *same.values(), self.unknown])
        self.need = np.array([t.need for t in self.templates])
        self.times = np.zeros((len(known) + 1, len(self.templates)), np.int32)
        for i, template in enumerate(self.templates):
            self.times[template.distinct, i] = template.times

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """The notices in each text."""
        words = split_plain(texts)
        flat, starts = words.flatten(), words.offsets.to_numpy().astype(np.int64)
        starts = starts - starts[0]
        numbers = self.numbers[pc.fill_null(pc.index_in(flat, self.vocabulary), len(self.vocabulary)).to_numpy()]
        return [self._find(numbers[a:b], texts[i]) for i, (a, b) in enumerate(zip(starts, starts[1:], strict=False))]

    def _find(self, text: np.ndarray, written: pa.StringScalar) -> list[dict]:
        """The notices in a text of numbered words; of those that claim the same words the longer match counts.

        Only templates whose words the text holds often enough can be covered by it.
        """
        times = np.bincount(text, minlength=self.unknown + 1)
        present = np.flatnonzero(times[: self.unknown])
        shared = np.minimum(self.times[present], times[present, None]).sum(axis=0)
        found = [match for i in np.flatnonzero(shared >= self.need) for match in self.templates[i].find(text)]
        if times[self.spdx]:
            found += spdx_lines(written.as_py())
        chosen = []
        for match in sorted(found, key=lambda m: (-m.words, -m.coverage, m.first, m.name)):
            if all(match.last < other.own or match.own > other.last for other in chosen):
                chosen.append(match)
        return [{"license": m.name, "coverage": m.coverage, "first_word": m.first, "last_word": m.last} for m in sorted(chosen, key=lambda m: (m.first, m.own))]


NOTICE = StructType([
    StructField("license", StringType()), StructField("coverage", DoubleType()),
    StructField("first_word", LongType()), StructField("last_word", LongType()),
])


def find_notices(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, least: float = LEAST_COVERAGE, text: str = "text") -> DataFrame:
    """Add notices, an array of the license notices in the whole text, to every document.

    ``notices`` maps names to a template text or several (``NOTICES`` by default);
    words in braces, the license's name, must stand unbroken in a text. Lines with
    an SPDX-License-Identifier are named by their expression as written. Each match
    tells its name, the share of the template's words that the text has in order
    (``least`` or more) and the numbers of its first and last word in the text.
    Null, empty and unlicensed texts get an empty array; a column called notices
    is replaced.
    """
    templates = notices or NOTICES

    @F.arrow_udf(ArrayType(NOTICE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(templates, least)
        for texts in batches:
            found = [row for piece in pieces(texts) for row in scanner.scan(piece)]
            yield pa.array(found, to_arrow_type(ArrayType(NOTICE)))

    return docs.withColumn("notices", scan(F.col(text)))
