"""Multiple regression from moments that are gathered in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPENDENT = 1e-10  # smallest eigenvalue of the terms' correlations that still tells them apart
EXACT = 1e-13  # share of unexplained variance that is rounding error


def _solve(n: float, means: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray, float | None] | None:
    """(coefficients, standard errors, share explained), intercept first; None if they aren't determined.

    ``means`` and ``cov`` hold the outcome first, then the terms.
    """
    terms, spread = len(means) - 1, np.sqrt(np.diag(cov)[1:])
    if n <= terms + 1 or not (spread > 0).all():
        return None
    scaled = cov[1:, 1:] / np.outer(spread, spread)
    if np.linalg.eigvalsh(scaled)[0] < DEPENDENT:
        return None
    inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
    slopes = inverse @ cov[1:, 0]
    left = max(0.0, cov[0, 0] - slopes @ cov[1:, 0])
    left = left if left > EXACT * cov[0, 0] else 0.0
    variance = left / (n - terms - 1)
    errors = np.sqrt(variance * np.concatenate([[1 + means[1:] @ inverse @ means[1:]], np.diag(inverse)]))
    coefficients = np.concatenate([[means[0] - slopes @ means[1:]], slopes])
    return coefficients, errors, 1 - left / cov[0, 0] if cov[0, 0] > 0 else None


def least_squares(df: DataFrame, outcome: Column, terms: Mapping[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Ordinary least squares with an intercept, per ``by`` group.

    One row per group and term, 'intercept' included: coefficient, std_error, t, and
    rows and r2 of the group. Rows with a null in the outcome or a term are left out. With too few rows or
    linearly dependent terms everything but rows is null; t is null for an exact fit.

    Only counts, means and covariances leave the tasks, one row for each group.
    """
    by, names, size = list(by), ["intercept", *terms], len(terms) + 1
    columns = {f"_x{i}": c.cast("double") for i, c in enumerate([outcome, *terms.values()])}
    data = df.select(*by, *[c.alias(name) for name, c in columns.items()]).dropna(subset=list(columns))
    pairs = list(combinations_with_replacement(columns, 2))
    moments = data.groupBy(*by).agg(
        F.count("*").alias("rows"), F.array(*map(F.avg, columns)).alias("_means"), F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("_cov")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(size)
        for batch in batches:
            found = []
            for n, means, flat in zip(batch["rows"], batch["_means"], batch["_cov"], strict=True):
                cov = np.zeros((size, size))
                if n:
                    cov[upper] = flat
                fit = _solve(n, np.array(means, float), cov + np.triu(cov, 1).T)
                none = [None] * len(names)
                coefficients, errors, r2 = fit or (none, none, None)
                found.append([{"term": t, "coefficient": c, "std_error": e, "r2": r2} for t, c, e in zip(names, coefficients, errors, strict=True)])
            yield batch[[*by, "rows"]].assign(fits=found)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moments.select(*by, "rows").schema)
    fits = moments.mapInPandas(solve, f"{fields}, fits array<struct<term: string, coefficient: double, std_error: double, r2: double>>")
    out = fits.select(*by, "rows", F.inline("fits"))
    return out.withColumn("t", F.when(F.col("std_error") != 0, F.col("coefficient") / F.col("std_error")))
