"""Parameterised SQL over named DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame] | None = None,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``text`` with ``tables`` visible under their names.

    Values in ``params`` are bound as named parameter markers (``:name``), so
    they are never spliced into the query text. The tables are passed to
    ``spark.sql`` as DataFrame arguments and referenced as ``{name}`` in the
    text, which keeps them local to this query instead of session-wide views.
    """
    return spark.sql(text, args=dict(params or {}), **dict(tables or {}))
