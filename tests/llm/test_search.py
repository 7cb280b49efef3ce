"""Search over several shards with many blocks, against scoring every document.  All texts are made up for the test."""

import random
from collections import Counter

import numpy as np

from meteolake.llm import search


def test_pruned_search_equals_scoring_every_document(spark):
    rnd = random.Random(3)
    frequent = [[f"{language}{i}" for i in range(300)] for language in ("north", "south", "east")]
    texts = []
    for i in range(1500):
        words = rnd.choices(frequent[i % 3], [1 / (n + 1) for n in range(300)], k=rnd.choice((3, 40, 200)))
        texts.append(" ".join([*words, f"pair{i // 2}", f"group{i // 40}", f"only{i}"]))
    texts[700:720] = texts[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    asked = [i for i in range(1500) if i % 20 == 0]

    counts = [Counter(t.split()) for t in texts]
    place = {w: n for n, w in enumerate(sorted({w for c in counts for w in c}))}
    times = np.zeros((len(texts), len(place)))
    for row, found in zip(times, counts):
        row[[place[w] for w in found]] = list(found.values())
    n, length = (times > 0).sum(axis=0), times.sum(axis=1, keepdims=True)
    impact = times * 2.2 / (times + 1.2 * (.25 + .75 * length / length.mean()))
    scores = (times[asked] * np.log(1 + (len(texts) - n + .5) / (n + .5))) @ impact.T
    expected = {q: sorted(range(len(texts)), key=lambda d: (-round(row[d], 4), d))[:7] for q, row in zip(asked, scores)}

    found = search.top_documents(docs.where("doc_id % 20 = 0"), docs, k=7, shard_documents=400).orderBy("rank").collect()
    assert {q: [r.doc_id for r in found if r.query_id == q] for q in asked} == expected
    assert all(abs(r.score - scores[r.query_id // 20, r.doc_id]) < 1e-4 for r in found)


def test_blocks_in_another_language_are_skipped():
    rnd = np.random.default_rng(5)
    names = rnd.integers(-2**62, 2**62, (2, 500))
    found = [np.unique(names[i % 2][rnd.zipf(1.3, 150) % 500], return_counts=True) for i in range(2048)]
    found = [(terms.view(np.uint64), counts) for terms, counts in found]
    packed = search._packed_shard(list(range(2048)), found)
    shard = search._Shard({c: packed.column(c)[0].as_buffer() for c in packed.schema.names}, 150)
    terms = found[0][0].view(np.int64)
    scored = search._search(shard, np.array([len(terms)]), terms, np.ones(len(terms)), search._Best(1, 10), 0)
    assert shard.blocks == 32 and scored <= 17


def test_long_queries_are_searched_in_smaller_groups():
    sizes = np.array([3, 4, 0, 0, 0, 50, 2, 8, 1])
    assert [list(p) for p in search.parts(sizes, 3, 10)] == [[0, 1, 2], [3, 4], [5], [6, 7], [8]]
    assert list(search.parts(sizes[:0], 3, 10)) == []


def test_texts_of_different_lengths_share_blocks_by_language():
    rnd = np.random.default_rng(7)
    names = rnd.integers(-2**62, 2**62, (2, 300))
    found = [np.unique(names[i % 2][rnd.zipf(1.3, rnd.choice((20, 200, 2000))) % 300], return_counts=True) for i in range(1024)]
    rows = np.repeat(np.arange(1024), [len(terms) for terms, _ in found])
    terms, counts = (np.concatenate(x) for x in zip(*found))
    order = search._similar_order(rows, terms, np.sqrt(counts), 1024)
    languages = (order % 2).reshape(-1, search.BLOCK_DOCUMENTS)
    assert (languages.min(axis=1) == languages.max(axis=1)).all()


def test_terms_are_found_by_their_leading_bits():
    held = np.unique(np.concatenate([np.arange(-5, 40, 2), [-2**63, 2**62, 2**63 - 2]]))
    packed = search._packed_shard([1], [(held.view(np.uint64), np.ones(len(held), np.int64))])
    shard = search._Shard({c: packed.column(c)[0].as_buffer() for c in packed.schema.names}, 10)
    wanted = np.array([-2**63, -6, -5, -4, 39, 2**61, 2**62, 2**63 - 2, 2**63 - 3])
    assert [int(shard.terms[at]) if at >= 0 else None for at in shard.find(wanted)] == [
        -2**63, None, -5, None, 39, None, 2**62, 2**63 - 2, None]


def test_texts_without_words_are_searched_and_find_nothing(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([(0, ""), (1, None), (2, " .")], schema)
    assert search.top_documents(empty, empty).collect() == []
    docs = empty.union(spark.createDataFrame([(3, "calm sea"), (4, "sea")], schema))
    found = search.top_documents(docs, docs, shard_documents=2).collect()
    assert {(r.query_id, r.doc_id) for r in found} == {(3, 3), (3, 4), (4, 3), (4, 4)}


def test_common_term_counts_once_in_a_query_of_several_rows():
    packed = search._packed_shard([1, 2], [(np.array([5], np.uint64), np.array([1]))] * 2)
    shard = search._Shard({c: packed.column(c)[0].as_buffer() for c in packed.schema.names}, 1)
    once, twice = search._Best(1, 2), search._Best(1, 2)
    search._search(shard, np.array([1]), np.array([5]), np.ones(1), once, 0)
    search._search(shard, np.array([2]), np.array([5, 5]), np.ones(2), twice, 0)
    assert once.score.tolist() == twice.score.tolist() == [[1, 1]]
