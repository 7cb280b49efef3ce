"""Whitening of embeddings along their leading principal components.

The components are found without ever forming the covariance matrix.  Every
pass over the data multiplies it with a narrow block of vectors, centring the
rows first.  Chebyshev polynomials, built up by their recurrence from such
passes, damp the part of the spectrum that is not wanted; QR and a
Rayleigh-Ritz step then turn the block towards the components, until the
residuals of all wanted ones certify them.

Entries are scaled to whole numbers first, so counts, sums and each row's
distance from the mean are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged
from meteolake.llm.vectors import common_width, finite_vectors

SCALE, SHIFT = 1024, 100_000
GUARD = 24              #: columns iterated beside the wanted ones
BOUND_STEPS = 10        #: Lanczos steps that bound the spectrum from below
AMPLIFICATION = 1e7     #: most that one filter may favour the first component
CERTIFIED = 1e-13       #: largest residual, as a share of the first eigenvalue
MAX_FILTERS = 200
BLOCKS_PER_SUM = 64     #: blocks of rows behind one partial sum, at small sizes

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


class Spectrum(NamedTuple):
    """Leading eigenpairs of a covariance, and what they were computed from."""

    count: int
    sums: list[int]
    trace: float
    values: np.ndarray      #: falling
    components: np.ndarray  #: one column each, of unit length


class Rows(NamedTuple):
    """Scaled vectors in packed blocks: a staged table (ids, entries)."""

    blocks: DataFrame
    width: int
    groups: int

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part`` over all blocks of rows.

        Tasks add up their blocks, groups of tasks add up those sums, and only
        the groups' sums reach the driver.
        """
        def summed(values: Callable[[pa.Scalar], np.ndarray]):
            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = None
                for batch in batches:
                    for packed in batch.column(0):
                        found = values(packed)
                        total = found if total is None else total + found
                if total is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])
            return add

        width = self.width
        kind = part(np.zeros((1, width), np.int64))
        tasks = self.blocks.select("entries").mapInArrow(summed(lambda b: part(_matrix(b, width))), "total binary")
        groups = tasks.repartition(self.groups).mapInArrow(
            summed(lambda b: np.frombuffer(b.as_buffer(), kind.dtype)), "total binary").collect()
        return sum((np.frombuffer(g["total"], kind.dtype) for g in groups), np.zeros(kind.size, kind.dtype)) \
            .reshape(kind.shape)


def _matrix(packed: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, width)


def scaled_rows(vectors: DataFrame) -> Rows:
    """Usable vectors as whole numbers ``floor(1024 * entry) + 100000``.

    Left out are null vectors, vectors with a null or non-finite entry, and
    vectors of another length than most.
    """
    width = common_width(vectors)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = finite_vectors(batch.column(1), width)
            if len(kept):
                entries = np.floor(SCALE * values).astype(np.int64) + SHIFT
                ids = batch.column(0).take(pa.array(kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([entries.tobytes()], pa.binary())],
                    names=["ids", "entries"])

    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.size("embedding") == width)
    blocks = staged(rows.mapInArrow(pack, "ids array<long>, entries binary"), "vectors")
    return Rows(blocks, width, max(1, math.isqrt(blocks.count() // BLOCKS_PER_SUM)))


def _lower_bound(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A value below all eigenvalues or close to the least, by Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    while True:
        after = product(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ after)
        for _ in range(2):
            for known in basis:
                after = after - (known @ after) * known
        rest = np.linalg.norm(after)
        least = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))[0]
        if len(basis) == min(BOUND_STEPS, len(start)) or rest <= 1e-9 * abs(least):
            return max(0.0, least - rest)
        beside.append(rest)
        basis.append(after / rest)


def leading_components(rows: Rows, wanted: int) -> Spectrum:
    """The ``wanted`` largest eigenvalues of the rows' covariance and their vectors."""
    width = rows.width
    moments = rows.total(lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    count, sums = int(moments[0]), [int(s) for s in moments[1:]]
    mean = moments[1:] / count
    spread = float(rows.total(lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / count
    if not spread:
        return Spectrum(count, sums, 0.0, np.empty(0), np.empty((width, 0)))

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return rows.total(part) / count

    random = np.random.default_rng(0)
    low = _lower_bound(product, random.standard_normal(width))
    block = np.linalg.qr(random.standard_normal((width, min(width, wanted + GUARD))))[0]
    image, before = product(block), math.inf
    for _ in range(MAX_FILTERS):
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding in very long sums may keep the residual just above the mark.
        if residual <= CERTIFIED or before / 2 < residual <= 1000 * CERTIFIED:
            break
        before = residual
        # The wanted part lies above the block's least value, the unwanted between it and the lower bound.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-9 * values[0])
        reach = math.acosh(max(1 + 1e-9, (values[0] - middle) / half))
        last, block = block, (image - middle * block) / half
        for _ in range(max(1, min(12, int(math.log(AMPLIFICATION) / reach))) - 1):
            last, block = block, 2 * (product(block) - middle * block) / half - last
        block = np.linalg.qr(block)[0]
        image = product(block)
    else:
        raise ArithmeticError(f"components not certified: residual {residual:.1e}")
    kept = np.flatnonzero(values[:wanted] > 1e-12 * values[0])  # directions without variance cannot be whitened
    return Spectrum(count, sums, spread, values[kept], block[:, kept])


def whitened_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and component, from 1 by falling variance.

    ``vectors`` has ``vec_id`` and ``embedding``.  ``deviation`` is the exact
    sum over dimensions of ``(n * x - sum of x) ** 2``; ``whitened`` is the
    vector's position along the component in standard deviations;
    ``explained`` the component's share of all variance; ``identity_error`` how
    far the covariance of the result is from the identity.  See ``scaled_rows``
    for the vectors left out.  Components without variance are left out too,
    so equal vectors alone, or none, give no rows.  Repeated rows stay repeated.
    """
    rows = scaled_rows(vectors)
    if not rows.width or rows.blocks.isEmpty():
        return vectors.sparkSession.createDataFrame([], RESULT)
    found = leading_components(rows, components)
    count, width, kept = found.count, rows.width, len(found.values)
    sums = np.array(found.sums)
    mean, project = sums / count, found.components / np.sqrt(found.values)
    whole, left = sums // count, sums % count  # keeps products of sums and entries small
    left_square = sum(int(v) ** 2 for v in left)

    def second_moments(x: np.ndarray) -> np.ndarray:
        scores = (x - mean) @ project
        return np.vstack([scores.T @ scores, scores.sum(axis=0)])

    moments = rows.total(second_moments) / count
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(kept)).max()) if kept else 0.0

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1)):
                x = _matrix(packed, width)
                near = x - whole
                deviation = (near ** 2).sum(axis=1).astype(object) * count ** 2 \
                    - 2 * count * (near @ left).astype(object) + left_square
                size = len(x) * kept
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, count)),
                    pa.array(np.repeat(deviation, kept).tolist(), pa.decimal128(38)),
                    pa.array(((x - mean) @ project).ravel()),
                    pa.array(np.tile(found.values / found.trace, len(x))),
                    pa.array(np.full(size, error)),
                ], names=[c.split()[0] for c in RESULT.split(", ")])

    return rows.blocks.mapInArrow(whiten, RESULT)
