"""Whitening, hard negatives and sharding on small tables, against brute force.

All rows are made up for the tests.
"""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import hard_negatives, shuffled_shards, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n string, rank string"  # n and rank clash with result columns


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors with copies, and rows that cannot be used."""
    random = np.random.default_rng(3)
    centres = random.normal(0, .3, (12, 10))
    x = (centres[random.integers(0, 12, 1500)] + random.normal(0, .05, (1500, 10))).astype(np.float32)
    x[900:1200] = x[5]
    rows = [(i, v.tolist(), int(random.integers(0, 4)), "x", None) for i, v in enumerate(x)]
    odd = [None, [], [1.0] * 9, [None] + [1.0] * 9, [float("nan")] * 10, [float("inf")] * 10]
    return rows, [(2000 + i, v, 1, None, None) for i, v in enumerate(odd)]


def test_whitening_equals_a_full_decomposition(spark, vectors):
    rows, odd = vectors
    got = whitening.whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), 4).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got.pivot(index="vec_id", columns="component", values="whitened")
    assert found.index.tolist() == [r[0] for r in rows]
    signs = np.sign((found.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(found.to_numpy() * signs, expected, atol=1e-9)
    np.testing.assert_allclose(got.explained[:4], values[:-5:-1] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(x)}
    deviation = got.groupby("vec_id").deviation.first()
    sums = x.sum(axis=0)
    assert [int(deviation[i]) for i in (0, 7)] == [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(x[i], sums)) for i in (0, 7)]


def test_whitening_without_variance(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, None, None) for i in range(5)], SCHEMA)
    line = spark.createDataFrame([(i, [float(i), 2.0], 0, None, None) for i in range(5)], SCHEMA)
    assert whitening.whitened_vectors(nothing).count() == whitening.whitened_vectors(equal).count() == 0
    assert {r.component for r in whitening.whitened_vectors(line).collect()} == {1}


def brute_force(rows, every, positives, negatives):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    found = set()
    for i in np.flatnonzero(ids % every == 0):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            found |= {(ids[i], ids[p], r + 1, ids[j], score[p], score[j]) for r, j in enumerate(fits[:negatives])}
    return found


def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch):
    rows, odd = vectors
    table = spark.createDataFrame(rows + odd + [(None, rows[0][1], 1, None, None), (3000, rows[0][1], None, None, None)], SCHEMA)
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 400)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 60)
    got = hard_negatives.hard_negatives(table, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 10, 5, 3)
    assert hard_negatives.hard_negatives(table.limit(0), lambda i: i % 10 == 0).count() == 0


def test_cover_tree_covers_every_point_once(vectors):
    points = np.array([r[1] for r in vectors[0]])
    order, nodes, radii = hard_negatives.cover_tree(points)
    assert sorted(order) == list(range(len(points))) and len(nodes) > 5
    for number, (_, parent, first, end) in enumerate(nodes):
        while number >= 0:  # own points lie within the radius of every node above
            apart = np.linalg.norm(points[order[first:end]] - points[order[nodes[number][0]]], axis=1)
            assert (apart <= radii[number] + 1e-9).all()
            number = nodes[number][1]


def test_shards_hold_every_record_in_an_order_of_their_own(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else f"text {i} é" * (i % 9), "s", i) for i in range(1000)]
    rows += [rows[3], rows[3], (None, "no id", "s", 0), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, `odd.name` int")
    orders = []
    for run, parts in enumerate((1, 7)):
        path = str(tmp_path / str(run))
        shuffled_shards.write_shuffled_shards(docs.repartition(parts), path, 6, seed=9, bucket_bytes=5000)
        read = shuffled_shards.read_shards(spark, path, docs)
        assert sorted(map(str, (tuple(r.record) for r in read.collect()))) == sorted(map(str, rows))
        places = shuffled_shards.shard_places(spark, path, docs).orderBy("shard", "slot").collect()
        assert [(p.shard, p.slot) for p in places] == [(s, k) for s in range(6) for k in range(168 if s in (0, 3) else 167)]
        orders.append([p.doc_id for p in places])
        texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
        assert all((p["size"], p.text_crc32) == (len(texts[p.doc_id]) + 8, zlib.crc32(texts[p.doc_id]))
                   for p in places if p.doc_id is not None)
    assert orders[0] == orders[1] != sorted(orders[0], key=lambda i: i or 0)  # the cluster does not matter
    neighbours = np.diff([i or 0 for i in orders[0]])
    assert np.abs(neighbours).mean() > 250  # a third of the range apart when uniform


def test_no_rows_give_no_shards(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shuffled_shards.write_shuffled_shards(docs, str(tmp_path / "x"), 4)
    assert shuffled_shards.shard_places(spark, str(tmp_path / "x"), docs).count() == 0
