"""Aggregate expressions for temperature statistics.

Temperatures carry at most two decimals, so their mean can be computed
exactly from integer hundredths.  That makes the mean independent of how
rows are split across tasks and lets "rounded half up" mean the exact value
rounded, not a binary approximation of it.  A group holding a value that is
not a whole number of hundredths (or NaN, infinity, huge values) falls back
to the floating-point mean, so NaN still makes the mean NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMIT = 1.0e6  # larger magnitudes are not treated as exact hundredths


def mean_of(column: str, places: int | None = None) -> Column:
    """Mean of the non-null values of ``column``; null when there are none.

    With ``places=2`` the exact mean is rounded half away from zero to two
    decimals.  The expression combines ordinary aggregates, so Spark still
    aggregates partially on the map side.
    """
    c = f"`{column}`"
    hundredths = (f"CASE WHEN isnan({c}) OR abs({c}) > {_LIMIT} THEN NULL "
                  f"ELSE CAST(round({c} * 100D) AS BIGINT) END")
    exact_row = f"({hundredths}) IS NOT NULL AND CAST({hundredths} AS DOUBLE) / 100D = {c}"
    n = f"count({c})"
    s = f"sum({hundredths})"
    inexact = f"count_if({c} IS NOT NULL AND NOT ({exact_row}))"
    if places is None:
        exact = f"{s} / ({n} * 100D)"
        fallback = f"avg({c})"
    elif places == 2:
        exact = f"CAST(signum({s}) * ((2 * abs({s}) + {n}) div (2 * {n})) AS DOUBLE) / 100D"
        fallback = f"round(avg({c}), 2)"
    else:
        raise ValueError("places must be None or 2")
    return F.expr(f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
                  f"WHEN {inexact} > 0 THEN {fallback} ELSE {exact} END")
