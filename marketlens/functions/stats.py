"""Tail probabilities as Spark expressions.

Spark SQL has no error or incomplete-beta function, so these reach the
special functions of Apache Commons Math, which every Spark distribution
ships, through ``try_reflect``. They are evaluated on test summaries (a few
rows), never on fact rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_two_sided(z: Column) -> Column:
    """2 · (1 − Φ(|z|))."""
    return _call(_ERF, "erfc", F.abs(z) / F.lit(math.sqrt(2.0)))


def normal_cdf(z: Column) -> Column:
    """Φ(z)."""
    return F.lit(0.5) * _call(_ERF, "erfc", -z / F.lit(math.sqrt(2.0)))


def t_two_sided(t: Column, df: Column) -> Column:
    """P(|T_df| > |t|) = I_{df/(df+t²)}(df/2, 1/2)."""
    x = df / (df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / 2.0, F.lit(0.5))


def t_upper(t: Column, df: Column) -> Column:
    """P(T_df > t)."""
    half = t_two_sided(t, df) / 2.0
    return F.when(t >= 0, half).otherwise(1.0 - half)


def chi2_upper(x: Column, dof: Column) -> Column:
    """P(χ²_dof > x)."""
    return _call(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)
