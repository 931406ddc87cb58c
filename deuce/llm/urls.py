"""Judging web addresses by listed rules, and by the words in them where no rule fits.

Host names run words together.  The likeliest split under word frequencies of
the pages' own text takes them apart, and a multinomial naive Bayes model of host
and path words, learned from the addresses that rules decide, judges the rest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deuce.llm.staging import staged

ADDRESS = "://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAG = re.compile(r"<[^>]*>")
WORD = re.compile(r"[a-z]+")
TOKEN = re.compile(r"[^\W\d_]+|\d+")
# A host name's labels have 63 characters at most, so no longer word can be part of one.
LONGEST = 63
# Size of the model: words share their odds with those of the same checksum modulo this number.
BUCKETS = 1 << 20
# Words of up to this many letters occur in most hosts, so their rows are dealt over several join keys.
SHORT, COPIES = 3, 16


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.regexp_extract(url, ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of rule and verdict of the longest rule that fits, or null.

    A rule ``host/path`` fits its host and all subdomains where the path starts
    with the rule's.
    """
    cases = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases)


class WordSplitter:
    """Most probable split of a name into words, by unigram frequencies.

    ``total`` is the number of words counted, if ``counts`` holds only some of them.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        self.total = total or sum(counts.values()) or 1
        self.cost = {w: math.log(self.total / n) for w, n in counts.items()}
        self.longest = min(LONGEST, max(map(len, counts), default=1))

    def split(self, name: str) -> list[str]:
        """Words of ``name``; letters of no known word stay together as cheaply as they can."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        unknown = math.log(10 * self.total)
        # The cheapest place for an unknown stretch to begin, whatever its length: each letter costs the same.
        begin = (math.inf, 0)
        for end in range(1, len(name) + 1):
            begin = min(begin, (best[end - 1][0] - 2.5 * (end - 1), end - 1))
            options = [(begin[0] + 2.5 * end + unknown, begin[1])]
            for start in range(max(0, end - self.longest), end):
                if cost := self.cost.get(name[start:end]):
                    options.append((best[start][0] + cost, start))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def address_words(host_words: str, path: str) -> Iterator[int]:
    """Buckets of the words of an address's split host and of its path; all numbers count as one word."""
    for word in host_words.replace(".", " ").split():
        yield crc32(b"host:" + word.encode()) % BUCKETS
    for word in TOKEN.findall(path.lower()):
        yield crc32(b"path:" + (b"0" if word.isdigit() else word.encode())) % BUCKETS


def page_words(pages: DataFrame, html_col: str) -> DataFrame:
    """Return (word, n) for the words in all pages' visible text; the empty word holds the total."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter = Counter()
            for html in frame["html"]:
                found.update(WORD.findall(TAG.sub(" ", html).lower()))
            found[""] = found.total()
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    return (
        pages.select(F.coalesce(html_col, F.lit("")).alias("html"))
        .mapInPandas(count, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.length("word") <= LONGEST)
    )


def split_hosts(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """Add host_words to distinct ``hosts``: words parted by blanks, and labels by dots as in the host.

    Every part of a host is looked up in ``words`` (of ``page_words``) by a join,
    so a task holds only the words that its own hosts contain.
    """

    def parts(keys: pd.Series, names: pd.Series) -> Iterator[tuple[int, str]]:
        for key, host in zip(keys, names, strict=True):
            yield key, ""
            for run in WORD.findall(host):
                for a in range(len(run)):
                    for b in range(a + 1, min(a + LONGEST, len(run)) + 1):
                        yield key, run[a:b]

    def inside(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in batched(parts(frame["key"], frame["host"]), 100_000):
                yield pd.DataFrame(set(some), columns=["key", "word"])

    @F.pandas_udf("string")
    def split(names: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        found = []
        for host, inner, sizes in zip(names, words, counts, strict=True):
            known = dict(zip(inner, sizes, strict=True))
            splitter = WordSplitter(known, known.pop(""))
            labels = [[["0"] if t.isdigit() else splitter.split(t) for t in TOKEN.findall(label)] for label in host.split(".")]
            found.append(".".join(" ".join(w for ws in label for w in ws) for label in labels))
        return pd.Series(found, dtype=object)

    # Hosts whose keys collide share their lists, which is harmless: no split uses a word from outside the host.
    keyed = hosts.withColumn("key", F.xxhash64("host"))
    short = F.length("word") <= SHORT
    looked_up = keyed.select("key", "host").mapInPandas(inside, "key long, word string")
    looked_up = looked_up.withColumn("copy", F.when(short, F.pmod("key", F.lit(COPIES))).otherwise(0).cast("int"))
    copied = words.withColumn("copy", F.explode(F.sequence(F.lit(0), F.when(short, COPIES - 1).otherwise(0))))
    known = looked_up.join(copied, ["word", "copy"]).groupBy("key").agg(F.collect_set(F.struct("word", "n")).alias("known"))
    return keyed.join(known, "key").select(*hosts.columns, split("host", "known.word", "known.n").alias("host_words"))


def with_host_words(addresses: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join ``addresses`` with the split ``hosts`` (host, addresses, host_words).

    Hosts of over a thousandth of all addresses, so fewer than a thousand, are
    broadcast; no key of the shuffled join is larger than that.
    """
    total = hosts.agg(F.sum("addresses")).first()[0] or 0
    often = F.col("addresses") * 1000 > total
    common = F.broadcast(hosts.where(often).drop("addresses"))
    rest = addresses.join(common.select("host"), "host", "left_anti").join(hosts.where(~often).drop("addresses"), "host")
    return addresses.join(common, "host").unionByName(rest)


@dataclass(frozen=True)
class AddressModel:
    """Log-odds to be blocked: of each bucket of words, and before any word is seen."""

    odds: np.ndarray
    prior: float

    def score(self, host_words: str, path: str) -> float:
        return self.prior + sum(float(self.odds[k]) for k in address_words(host_words, path))


def train_addresses(judged: DataFrame) -> AddressModel:
    """Learn from addresses (host_words, path, rule, verdict) that rules decide.

    An address teaches only with what its rule didn't look at, so the model
    learns words instead of repeating the rules.  Counts cover all addresses and
    all their words; their size is fixed by ``BUCKETS``.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((BUCKETS + 1, 2), np.int64)
        for frame in frames:
            for host_words, path, rule, verdict in frame.itertuples(index=False):
                name, _, start = rule.partition("/")
                labels = host_words.split(".")
                rest = ".".join(labels[: len(labels) - len(name.split("."))])
                for k in (BUCKETS, *address_words(rest, path[1 + len(start) :])):
                    seen[k, int(verdict == "block")] += 1
        used = np.flatnonzero(seen.any(axis=1))
        yield pd.DataFrame({"bucket": used, "allow": seen[used, 0], "block": seen[used, 1]})

    counts = (
        judged.where("rule is not null")
        .select("host_words", "path", "rule", "verdict")
        .mapInPandas(count, "bucket int, allow long, block long")
        .groupBy("bucket")
        .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        .toArrow()
    )
    seen = np.zeros((BUCKETS + 1, 2))
    seen[counts["bucket"].to_numpy()] = np.column_stack([counts["allow"].to_numpy(), counts["block"].to_numpy()])
    (allow, block), words = seen[BUCKETS], seen[:BUCKETS]
    used = words.any(axis=1)
    shares = np.log((words + 1) / (words.sum(axis=0) + max(1, used.sum())))
    odds = np.where(used, shares[:, 1] - shares[:, 0], 0.0).astype(np.float32)
    return AddressModel(odds, math.log((block + 1) / (allow + 1)))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return (id, host, path, rule, verdict, score) for every page.

    ``rules`` are (allow or block, host/path); the longest fitting one decides.
    Otherwise the verdict is the model's: block if the score, the log-odds of the
    address's words, is above 0.  Words the model doesn't know count for nothing,
    and an address without any host and path is allowed.  Repeated rows are
    judged alike and all returned; an empty table gives an empty one.
    """
    host, path = address_parts(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        id_col, "host", "path", "found.rule", "found.verdict"
    )
    hosts = parts.groupBy("host").agg(F.count(F.lit(1)).alias("addresses"))
    hosts = staged(split_hosts(hosts, page_words(pages, html_col)), "host-words")
    parts = staged(with_host_words(parts, hosts), "addresses")
    model = train_addresses(parts)

    @F.pandas_udf("double")
    def scored(hosts: pd.Series, host_words: pd.Series, paths: pd.Series) -> pd.Series:
        rows = zip(hosts, host_words, paths, strict=True)
        return pd.Series([model.score(w, p) if h or p else -math.inf for h, w, p in rows], dtype=float)

    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    scores = parts.withColumn("score", scored("host", "host_words", "path"))
    return scores.select(id_col, "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
