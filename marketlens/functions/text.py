"""Text cleaning expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. White space includes the no-break spaces that raw exports
carry (U+00A0, U+2007, U+202F) and the byte-order mark, which Spark's ``trim``
and Java's ``\\s`` alone do not cover.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed or collapsed by the cleaners below.
WHITESPACE = r"[\s\u00A0\u2007\u202F\uFEFF]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def collapse_ws(c, sep: str = " ") -> Column:
    """Strip the outer white space and turn each inner run into ``sep``."""
    return F.regexp_replace(strip_ws(c), rf"{WHITESPACE}+", sep)


def blank_to_null(c) -> Column:
    col = _col(c)
    return F.when(col != "", col)


def clean_lower(c) -> Column:
    """Stripped and lower-cased; used for devices, platforms and currencies."""
    return F.lower(strip_ws(c))


def category_key(c) -> Column:
    """Normalised category code.

    Stripped, lower-cased, each inner run of white space or ``_`` made a
    single ``_``; an empty result is null. Applying it twice changes nothing.
    """
    folded = F.regexp_replace(F.lower(strip_ws(c)), rf"(?:{WHITESPACE}|_)+", "_")
    return blank_to_null(folded)


def round_type_key(c) -> Column:
    """Normalised funding round type: stripped, lower-cased, inner spaces as ``-``."""
    return F.regexp_replace(F.lower(strip_ws(c)), rf"{WHITESPACE}+", "-")


def locality_key(c) -> Column:
    """Locality name stripped of white space, with ``ё`` written ``е``."""
    return F.translate(strip_ws(c), "ёЁ", "еЕ")


def normalize_text(c, synonyms: dict[str, str] | None = None, lower: bool = True) -> Column:
    """Strip, collapse inner white space, optionally lower-case, map synonyms, blank to null."""
    col = collapse_ws(c)
    if lower:
        col = F.lower(col)
    if synonyms:
        pairs = []
        for key, value in synonyms.items():
            pairs += [F.lit(key.lower() if lower else key), F.lit(value)]
        col = F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)
    return blank_to_null(col)
