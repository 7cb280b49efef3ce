"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(rows: DataFrame, column: str = "embedding") -> int:
    """The length that most vectors have, the larger one if tied; 0 without vectors."""
    found = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count() \
        .orderBy(F.desc("count"), F.desc("width")).first()
    return found["width"] if found else 0


def finite_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that hold ``width`` finite entries, and these as doubles."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = vectors.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)  # null entries arrive as NaN
    return rows[finite], values[finite]
