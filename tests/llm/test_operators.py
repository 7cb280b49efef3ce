"""Every operator on small tables with odd rows, against brute force.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteolake.llm import (decontamination, encoding, fixity, language, ngram_join, packing, search, token_counts,
                           token_store, toxicity, url_filter)
from meteolake.llm.components import connected_components

WORDS = "river stone cloud amber violet quiet morning harbor lantern meadow copper winter signal garden pocket".split()
SCHEMA = "doc_id long, text string, lang string, score string"  # score clashes with result columns


def sentence(seed: int, words: int = 40) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 30)) for _ in range(words))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1)
    near = base.rsplit(" ", 1)[0] + " changed"
    texts = [base, base, near, sentence(2), "", None, " \n\t", "Two Words", "two  words", "a\x1cb <|endoftext|> é…", "日本語",
             sentence(3, 6000), sentence(2).upper()]
    rows = [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, sentence(4), None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_encode_like_the_library():
    rnd = random.Random(5)
    parts = ["a", "B", "'s", "'", ".", " ", "  ", "\n", "\t", "é", "1", "…", "\u0301", "-", "\r\n", "(", "\xa0", "\u2003", "<|endoftext|>"]
    texts = [None, "", *("".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(3000))]
    for name, cut in (("word_bpe_49k.json", encoding.word_pieces), ("byte_bpe_50k.json", encoding.byte_level_pieces)):
        whole = Tokenizer.from_file(tokenizer(name))
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
        encoder = encoding.PieceEncoder(tokenizer(name), cut)
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
        assert encoder.count(pa.array(texts)).tolist() == [len(e) for e in expected]


def test_new_words_are_encoded_together():
    encoder = encoding.PieceEncoder(tokenizer("word_bpe_49k.json"), encoding.word_pieces)
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: encode(given.append(t) or t for t in texts)
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcdeé\u0301İß1\x02", k=9)) for _ in range(3000)]
    texts = [" ".join(words[i:i + 30]) for i in range(0, 3000, 30)] + ["\x01", "a \x01 b", "c\x01", "\u0301 \u0301a", "a"]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert len(given) < 30


def test_token_counts(docs, nothing):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json")).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False).ids))
                for r in docs.collect()]
    assert [tuple(r)[:3] for r in found] == expected
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert token_counts.token_counts(nothing, tokenizer("byte_bpe_50k.json")).count() == 0


def expected_ids(docs) -> list[tuple[int, list[int]]]:
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    return [(r.doc_id, whole.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_store_round_trip(spark, docs, nothing, tmp_path):
    token_store.write_token_store(docs, str(tmp_path / "store"), tokenizer("word_bpe_49k.json"), 2)
    found = token_store.stored_documents(spark, str(tmp_path / "store")).orderBy("start").collect()
    ids = expected_ids(docs)
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in found) == sorted((d or -1, len(i), crc(i)) for d, i in ids)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda d: -1 if d is None else d)
    assert token_store.read_document(spark, str(tmp_path / "store"), 11).tolist() == dict(ids)[11]
    assert token_store.read_document(spark, str(tmp_path / "store"), 99) is None
    token_store.write_token_store(nothing, str(tmp_path / "empty"), tokenizer("word_bpe_49k.json"), 2)
    assert token_store.stored_documents(spark, str(tmp_path / "empty")).count() == 0


def test_packing_places_every_id_once(docs, nothing):
    found = packing.packed_sequences(docs, tokenizer("word_bpe_49k.json"), 2, capacity=64).collect()
    ids = expected_ids(docs)
    pieces = sorted((d or -1, at, crc(i[at:at + 64]), len(i)) for d, i in ids for at in range(0, len(i), 64))
    assert sorted((r.doc_id or -1, r.start, r.ids_crc32, r.doc_tokens) for r in found) == pieces
    by_sequence = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert packing.packed_sequences(nothing, tokenizer("word_bpe_49k.json"), 2).count() == 0


def test_histogram_packing_is_complete_and_tight():
    rnd = random.Random(3)
    histogram = {rnd.randint(1, 500): rnd.randint(1, 900) for _ in range(200)}
    patterns = packing.pack_histogram(histogram, 512)
    placed = {}
    for count, lengths in patterns:
        assert sum(lengths) <= 512
        for length in lengths:
            placed[length] = placed.get(length, 0) + count
    assert placed == histogram
    total = sum(k * v for k, v in histogram.items())
    assert sum(c for c, _ in patterns) <= 1.05 * total / 512 + 1


def brute_components(rows, percent=80):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    part = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            part = [part[a] if p == part[b] else p for p in part]
    ids = lambda p: [d for (d, _), q in zip(rows, part) if q == p and d is not None]
    return sorted((d or -1, len(s), min(ids(p), default=-1)) for (d, _), s, p in zip(rows, sets, part))


@pytest.mark.parametrize("small", [16, 1])
def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch, small):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", small)
    monkeypatch.setattr(ngram_join, "PIVOT_ROUNDS", 2)
    rnd, rows = random.Random(9), [(r.doc_id, r.text) for r in docs.collect()]
    for n in range(60):  # a crowd of copies, each with some words changed
        words = sentence(77, 60).split()
        for _ in range(rnd.randint(0, 2)):
            words[rnd.randrange(60)] = f"other{n}"
        rows.append((100 + n, " ".join(words)))
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda v: -1 if v is None else v
    expected = [(key(d) if d != -1 else -1, n, c) for d, n, c in brute_components(rows)]
    assert sorted((r.doc_id or -1, r.n_shingles, key(r.component_id)) for r in found) == expected


def test_near_duplicates_of_nothing(nothing):
    assert ngram_join.near_duplicate_groups(nothing).count() == 0


def test_sketches_bound_the_overlap():
    rnd = np.random.default_rng(1)
    for n, m in ((1, 1), (5, 900), (300, 320)):
        shared = rnd.integers(0, 1 << 63, min(n, m) // 2 + 1, np.uint64)
        a, b = (np.unique(np.append(shared, rnd.integers(0, 1 << 63, k, np.uint64))) for k in (n, m))
        assert ngram_join.most_shared(ngram_join.sketch(a), ngram_join.sketch(b)) >= len(np.intersect1d(a, b))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, 100 + i) for i in range(1, 20)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 21)}, **{i: 100 for i in range(100, 120)}}


def test_leaks_are_found_whole_and_reordered(spark, docs, nothing):
    item = sentence(50, 30)
    words = item.split()
    shuffled = " ".join(words[20:] + words[10:20] + words[:10])
    texts = [sentence(51) + " " + item.upper() + ". " + sentence(52), shuffled, " ".join(words[:12]), sentence(53), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    found = decontamination.contaminated_documents(rows, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(0, 7, 1.0), (1, 7, 1.0)]
    assert len(found[1].tiles) == 3 and found[0].tiles[0].word == 40
    assert decontamination.contaminated_documents(rows, nothing.selectExpr("doc_id item_id", "text")).count() == 0


def test_search_equals_scoring_all_documents(docs, nothing):
    found = search.top_documents(docs, docs, k=3).collect()
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = [(r.doc_id, split(r.text)) for r in docs.collect() if r.doc_id is not None]
    average, frequency = sum(len(w) for _, w in rows) / len(rows), {}
    for _, words in rows:
        for w in set(words):
            frequency[w] = frequency.get(w, 0) + 1
    for query in (0, 4, 7, 11):
        words, scores = dict(rows)[query], []
        for doc, text in rows:
            score = 0.0
            for w in words:
                n = text.count(w)
                score += np.log(1 + (len(rows) - frequency[w] + .5) / (frequency[w] + .5)) * n * 2.2 / (
                    n + 1.2 * (.25 + .75 * len(text) / average)) if n else 0
            scores.append((-round(score, 6), doc))
        expected = [doc for s, doc in sorted(scores)[:3] if s < 0]
        assert [r.doc_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == expected
    assert search.top_documents(nothing, docs).count() == search.top_documents(docs, nothing).count() == 0


def test_damaged_records_are_located(spark, nothing):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
                                     F.when(F.col("id") != 9, F.concat(F.lit("page "), "id")).alias("html"))
    changed = pages.withColumn("html", F.when(F.col("page_id").isin(5, 2222), F.lit("page X")).otherwise(F.col("html")))
    found = fixity.damaged_records(pages, changed).where("state = 'damaged'").collect()
    assert sorted(r.page_id for r in found) == [5, 2222]
    lost = fixity.damaged_records(pages, pages.where("page_id != 17")).where("state != 'moved'").collect()
    assert [(r.page_id, r.state) for r in lost] == [(17, "missing")]
    assert fixity.damaged_records(pages, pages).count() == 0
    empty = pages.limit(0)
    assert fixity.damaged_records(empty, empty).count() == 0


def test_near_duplicates_link_through_missing_and_repeated_ids(spark):
    def changed(seed: int, last: int) -> str:
        """One text with other words in place of its last ones."""
        return " ".join(sentence(seed, 100).split()[:100 - last] + [f"new{i}" for i in range(last)])

    # 6 changed words leave 90 of 102 shingles shared, 12 leave 84 of 108.
    rows = [(1, changed(50, 0)), (None, changed(50, 6)), (None, changed(50, 6)), (3, changed(50, 12)),
            (5, changed(51, 0)), (7, changed(52, 0)), (5, changed(52, 6)), (9, changed(51, 12)), (None, changed(53, 0))]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in found)) == [
        (0, 0), (0, 1), (0, 1), (1, 1), (3, 1), (5, 5), (5, 5), (7, 5), (9, 9)]


def test_urls_are_judged_by_rule_then_list(spark):
    urls = ["HTTP://A.Example.NET/en/x?q", "http://b.net/de", "http://b.net", "x://spam7.org/fr/", "x://spam7.org/de", None,
            "no url", *(f"http://h{i}.org/" for i in range(500)), *(f"http://spam{i}.org/" for i in range(20))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("allow", "org", "/fr/")]
    listed = pages.where("url LIKE '%//spam%' OR url IS NULL OR url = 'no url'")
    found = url_filter.judged_urls(pages, listed, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found[:7]] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/de", "net/", "block"), ("b.net", "", None, "allow"),
        ("spam7.org", "/fr/", "org/fr/", "allow"), ("spam7.org", "/de", None, "block"), ("", "", None, "allow"), ("", "", None, "allow")]
    assert all((r.verdict == "block") == r.host.startswith("spam") for r in found[7:])
    assert url_filter.judged_urls(pages.limit(0), listed, rules).count() == 0
    assert url_filter.judged_urls(pages, listed.limit(0), []).where("verdict = 'block' OR rule IS NOT NULL").count() == 0


@pytest.mark.parametrize("keys_per_cascade", [700, 1_000_000])
def test_long_lists_equal_a_set_lookup(spark, keys_per_cascade):
    keys = spark.range(20_000).select(F.concat(F.lit("h"), F.col("id") % 50, F.lit(".org/"), "id").alias("key"))
    keys = keys.union(keys.limit(30)).union(spark.sql("SELECT CAST(NULL AS string)"))
    # Some listed keys are never asked for, some twice, and one is null.
    listed = keys.where("xxhash64(key) % 7 = 0 OR key IS NULL").union(spark.range(500).select(F.col("id").cast("string")))
    expected = {r.key for r in listed.collect()} - {None}
    is_listed = url_filter.listed_among(keys, listed, keys_per_cascade)
    found = keys.select("key", is_listed(F.col("key")).alias("listed")).collect()
    assert len(found) == 20_031 and all(r.listed == (r.key in expected) for r in found)


def test_held_out_languages_and_toxicity(spark, data_root, nothing):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = language.train_language_model(docs.where("doc_id % 4 != 2"))
    right = language.identified_languages(docs, model).join(docs, "doc_id").where("doc_id % 4 = 2") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    scores = toxicity.toxicity_scores(docs, toxicity.train_toxicity_model(docs, labels.where("doc_id % 5 != 0")))
    held = scores.join(labels, "doc_id").where("doc_id % 5 = 0").toPandas()
    assert ((held.predicted == 1) & (held.toxic == 0)).sum() <= 2
    assert (held.predicted == held.toxic).mean() > 0.93


def test_models_take_odd_texts_and_empty_tables(docs, nothing):
    model = language.train_language_model(nothing)
    found = {r.doc_id: r for r in language.identified_languages(docs, model).collect()}
    assert found[5].lang_pred == "und" and found[5].score == 0 and not found[6].accepted and found[0].accepted
    scores = toxicity.toxicity_scores(docs, toxicity.train_toxicity_model(docs, nothing.selectExpr("doc_id", "1 AS toxic")))
    assert [r.score for r in scores.collect()] == [0.0] * docs.count()
