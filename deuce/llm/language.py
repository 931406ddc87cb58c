"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent character n-grams.  A document's own
most frequent n-grams are looked up in each profile, and how far each stands out
of place is summed; the language with the smallest sum wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
EDGE = ord("_")
PART = 1 << 20
BLANK = re.compile(r"\s")


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def ngrams(text: str) -> np.ndarray:
    """All one- to three-character n-grams of a text's lower-case words, edges marked.

    Each is one number, 21 bits a character.  A text without letters has none.
    """
    points = np.frombuffer(f"_{text.lower()}_".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    points[~letters()[points]] = EDGE
    inside = points != EDGE
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.concatenate([points[inside], pairs[inside[:-1] | inside[1:]], triples[inside[1:-1]]])


def counted(grams: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their summed counts."""
    found, place = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(place, np.concatenate(times)).astype(np.int64)


def stretches(text: str) -> Iterator[str]:
    """A text in parts of about ``PART`` characters, cut at white space only, where no n-gram crosses."""
    start = 0
    while len(text) - start > PART and (blank := BLANK.search(text, start + PART)):
        yield text[start : blank.start()]
        start = blank.start()
    yield text[start:]


def text_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and how often each occurs."""
    parts = [np.unique(ngrams(part), return_counts=True) for part in stretches(text)]
    return parts[0] if len(parts) == 1 else counted(*map(list, zip(*parts, strict=True)))


def ranked(text: str, size: int) -> np.ndarray:
    """A text's most frequent n-grams, ties in their own order."""
    grams, times = text_counts(text)
    return grams[np.argsort(-times, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400) -> dict[str, list[int]]:
    """Rank the ``size`` most frequent n-grams of each language over all its texts.

    Spark adds up the counts; the driver gets ``size`` n-grams a language.  Rows
    with a null language or text teach nothing.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                text, start = list(group["text"]), 0
                ends = np.cumsum([len(t) for t in text])
                parts = []
                while start < len(text):
                    stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PART)))
                    parts.append(text_counts("\n".join(text[start:stop])))
                    start = stop
                grams, times = counted(*map(list, zip(*parts, strict=True)))
                yield pd.DataFrame({"lang": lang, "gram": grams, "times": times})

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    rows = (
        docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .where("lang is not null and text is not null")
        .mapInPandas(count, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .withColumn("place", place)
        .where(F.col("place") <= size)
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def out_of_place(grams: np.ndarray, known: np.ndarray, rank: np.ndarray, size: int) -> int:
    """Sum of the distances between each n-gram's place here and in a profile; ``size`` if it isn't there.

    ``known`` has the profile's n-grams in ascending order, ``rank`` their places.
    """
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return int(np.where(known[at] == grams, np.abs(rank[at] - np.arange(len(grams))), size).sum())


def language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """Struct of lang and score (0 to 1): the nearest profile, and how near it is.

    Null texts, texts without a letter and an empty set of profiles give ``und``
    with score 0; ties go to the first language by name.
    """
    size = max(map(len, profiles.values()), default=1)
    order = {lang: np.argsort(grams) for lang, grams in profiles.items()}
    sorted_profiles = {lang: (np.array(grams)[order[lang]], order[lang]) for lang, grams in profiles.items()}

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked(text or "", size)
        if not len(grams) or not sorted_profiles:
            return UNKNOWN, 0.0
        distance, lang = min((out_of_place(grams, *p, size), lang) for lang, p in sorted_profiles.items())
        return lang, 1 - distance / (size * len(grams))

    @F.pandas_udf("lang string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(judge, texts), columns=["lang", "score"])

    return judged(text)
