"""Jobs that explore all raw tables together: references between them and misspelt values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import WHITESPACE, blank_to_null
from marketlens.operators.explore import find_references
from marketlens.operators.spelling import near_spellings
from marketlens.sources.tables import SCHEMAS, load

# Columns with names that people typed.
NAMES = [
    ("companies", "category_code"), ("companies", "name"), ("localities", "locality_name"), ("show_events", "city_name"), ("books", "author_name"),
]


def database_references(spark: SparkSession, base: str) -> DataFrame:
    """Likely references between the columns of all raw tables, with the share of orphans."""
    return find_references({name: load(spark, base, name) for name in SCHEMAS})


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Names and categories one slip apart, so that typing errors don't split companies, places or authors.

    Case, white space, underscores and ё against е make no difference.
    """

    def plain(column: str):
        text = F.translate(F.lower(F.col(column)), "ё", "е")
        return blank_to_null(F.trim(F.regexp_replace(text, rf"(?:{WHITESPACE}|_)+", " ")))

    values = [load(spark, base, table).select(F.lit(f"{table}.{column}").alias("source"), plain(column).alias("value")) for table, column in NAMES]
    return near_spellings(reduce(DataFrame.unionByName, values), "value", ["source"])


# Equivalent SQL (DuckDB dialect): all pairs are compared. The distance there counts bytes, so Cyrillic letters become single ones.
SPELLING_VARIANTS_SQL = r"""
WITH v AS (
  SELECT 'companies.category_code' AS source, category_code AS v FROM companies UNION ALL SELECT 'companies.name', name FROM companies
  UNION ALL SELECT 'localities.locality_name', locality_name FROM localities UNION ALL SELECT 'show_events.city_name', city_name FROM show_events
  UNION ALL SELECT 'books.author_name', author_name FROM books),
n AS (SELECT source, trim(regexp_replace(replace(lower(v), 'ё', 'е'), '(?:[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]|_)+', ' ', 'g')) AS v FROM v),
c AS (SELECT source, v, count(*) AS n FROM n WHERE v != '' GROUP BY ALL)
SELECT a.source, CASE WHEN a.n >= b.n THEN b.v ELSE a.v END AS variant, CASE WHEN a.n >= b.n THEN a.v ELSE b.v END AS likely,
       least(a.n, b.n) AS variant_rows, greatest(a.n, b.n) AS likely_rows
FROM c a JOIN c b ON a.source = b.source AND a.v < b.v AND abs(length(a.v) - length(b.v)) <= 1 AND damerau_levenshtein(translate(a.v, 'абвгдежзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}<>'), translate(b.v, 'абвгдежзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}<>')) = 1
"""
