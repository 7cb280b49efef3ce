"""Exact block-list membership of URLs by a cascade of Bloom filters.

The first filter holds the listed keys.  Over the complete set of keys the
corpus can ask for, its false positives are known, so a second filter holds
those; a third holds the listed keys the second wrongly accepts, and so on
until a level has no false positive left.  A key's first rejecting level then
tells exactly whether it is listed.  The filters go along with the scan, which
needs no join.  Keys of a long list are dealt to several cascades, so that no
single filter outgrows a row.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

#: About as many listed keys share a cascade, whose largest filter then takes up to 24 MB.
KEYS_PER_CASCADE = 8_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str


class Level(NamedTuple):
    """One Bloom filter: a one-row frame of 64-bit words, its size and hash count."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int


def url_host(url: Column) -> Column:
    """The authority after the first ``://``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict); null if none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _bit(key: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits))


def _level(keys: DataFrame, count: int, others: int, number: int) -> Level:
    """A filter of ``keys`` that about as many of the ``others`` pass as it holds."""
    hashes = min(16, max(2, math.ceil(math.log2(max(1, others) / count)) + 1))
    bits = 64 * math.ceil(count * hashes / math.log(2) / 64)
    seed = 100 * number
    places = keys.select(F.explode(F.array(*[_bit(F.col("key"), seed + i, bits) for i in range(hashes)])).alias("at"))
    set_bits = places.select(F.expr("at div 64").alias("word"),
                             F.expr("shiftleft(1L, cast(at % 64 as int))").alias("mask"))
    # Words without a bit are filled in, so that a word's place is its number.
    words = set_bits.union(keys.sparkSession.range(bits // 64).select("id", F.lit(0).cast("long"))) \
        .groupBy("word").agg(F.bit_or("mask").alias("mask")) \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))), lambda w: w["mask"]).alias("words"))
    return Level(staged(words, "filter"), bits, hashes, seed)


def _accepts(level: Level, key: Column) -> Column:
    words = level.words.scalar()
    accepted = F.lit(True)
    for i in range(level.hashes):
        at = _bit(key, level.seed + i, level.bits)
        word = F.get(words, F.floor(at / 64).cast("int"))
        accepted &= F.getbit(word, (at % 64).cast("int")) == 1
    return accepted


def filter_cascade(keys: DataFrame) -> list[Level]:
    """Filters for ``keys``: distinct rows (key, listed) of everything ever asked."""
    levels, inside = [], True
    while True:
        sizes = {r[0]: r[1] for r in keys.groupBy("listed").count().collect()}
        count, others = sizes.get(inside, 0), sizes.get(not inside, 0)
        if not count:
            return levels
        level = _level(keys.where(F.col("listed") == inside), count, others, len(levels) + 1)
        levels.append(level)
        # Keys this level holds go on with the others that it wrongly accepts.
        keys = staged(keys.where((F.col("listed") == inside) | _accepts(level, F.col("key"))), "passed")
        inside = not inside


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact membership of a key that was among those the cascade was built on."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in range(len(levels), 0, -1):
        answer = F.when(~_accepts(levels[number - 1], key), F.lit(number % 2 == 0)).otherwise(answer)
    return answer


def url_key(host: Column, path: Column) -> Column:
    """What lists hold of a URL: its host and path, without scheme, query and fragment."""
    return F.concat(host, path)


def _cascade_of(key: Column, cascades: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(cascades))


def listed_among(keys: DataFrame, listed: DataFrame, keys_per_cascade: int = KEYS_PER_CASCADE) -> Callable[[Column], Column]:
    """A condition telling whether a key is listed, exact for all keys of ``keys``.

    Both tables have one column ``key``.  Null keys are not listed.
    """
    marked = keys.select("key", F.lit(True).alias("asked"), F.lit(False).alias("listed")) \
        .union(listed.select("key", F.lit(False), F.lit(True))).where(F.col("key").isNotNull())
    universe = staged(marked.groupBy("key").agg(F.bool_or("asked").alias("asked"), F.bool_or("listed").alias("listed"))
                      .where("asked").select("key", "listed"), "keys")
    count = max(1, math.ceil(universe.where("listed").count() / keys_per_cascade))
    cascades = [filter_cascade(universe.where(_cascade_of(F.col("key"), count) == i)) for i in range(count)]

    def condition(key: Column) -> Column:
        answer = F.lit(False)
        for i, levels in enumerate(cascades):
            answer = F.when(_cascade_of(key, count) == i, is_listed(key, levels)).otherwise(answer)
        return key.isNotNull() & answer

    return condition


def judged_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: host, path, the longest fitting rule and the verdict.

    Without a fitting rule a page is blocked if ``listed``, a table of ``url``,
    holds a URL of the same host and path.  Null URLs and those without ``://``
    have an empty host and path and never count as listed.  Repeated rows stay repeated.
    """
    def parts(rows: DataFrame, *keep: str) -> DataFrame:
        return rows.select(*keep, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    key = F.nullif(url_key(F.col("host"), F.col("path")), F.lit(""))
    urls = parts(pages, "page_id")
    blocked = listed_among(urls.select(key.alias("key")), parts(listed).select(key.alias("key")))(key)
    rule = matching_rule(F.col("host"), F.col("path"), rules) if rules \
        else F.lit(None).cast("struct<rule: string, verdict: string>")
    return urls.withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"))
