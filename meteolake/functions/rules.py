"""The Silver quality rules.

Null rule: city, temperature, humidity and sky condition must all be present
(observation time is not checked).  Range rule: temperature must lie within
-70..70 degrees; the bounds pass, null passes, NaN fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_RULE_COLUMNS = ("city", "temperature", "humidity", "sky_condition")
TEMP_LOW = -70.0
TEMP_HIGH = 70.0


def any_null(columns=NULL_RULE_COLUMNS) -> Column:
    """True when at least one of the columns is null (NaN is not null)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def out_of_range(column: str = "temperature", low: float = TEMP_LOW,
                 high: float = TEMP_HIGH) -> Column:
    """True below ``low``, above ``high`` or NaN; false for null."""
    t = F.col(column)
    return F.coalesce(F.isnan(t) | (t < low) | (t > high), F.lit(False))


def plausible_temperature(column: str = "temperature", low: float = TEMP_LOW,
                          high: float = TEMP_HIGH) -> Column:
    """True for a present, finite temperature within the range."""
    t = F.col(column)
    return t.isNotNull() & ~F.isnan(t) & (t >= low) & (t <= high)
