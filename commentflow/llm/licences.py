"""Which licence applies to each file of a source tree.

A licence notice in a file, or the text of a licence file, is recognised by the
cosine of its TF-IDF vector with known notices. A file without a notice of its
own inherits the licence file of the nearest directory above it, found by
joining directories with their ancestors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.licence_notices import NOTICES
from commentflow.session import ship_package

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([.-][^/]*)?$"
MIN_COSINE = 0.85
_WORDS = re.compile(r"[^\W\d_]+|[0-9]+(?:[.][0-9]+)*")
_POINT_ZERO = re.compile(r"(?<=[0-9])[.]0(?![.]?[0-9])")
_COMMON = frozenset("a and any as at be by for from in is it not of on or that the this to with you".split())


def _words(text: str) -> list[str]:
    """Lower-cased words and numbers; version 2.0 is version 2."""
    return _WORDS.findall(_POINT_ZERO.sub("", text.lower()))


class NoticeIndex:
    """TF-IDF vectors of the known notices, and where in them each pair of neighbouring words stands."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        known = [(name, words) for name, texts in notices.items() for words in map(_words, texts)]
        self.names = [name for name, _ in known]
        self.sizes = [len(words) for _, words in known]
        self.bags = [Counter(words) for _, words in known]
        self.numbers = [{w for w in bag if w[0].isdigit()} for bag in self.bags]
        seen = Counter(w for bag in self.bags for w in bag)
        self.unknown = math.log(1 + len(known)) + 1
        self.idf = {w: math.log((1 + len(known)) / (1 + n)) + 1 for w, n in seen.items()}
        self.norms = [self._norm(bag) for bag in self.bags]
        self.pairs: dict[tuple[str, str], list[tuple[int, int]]] = {}
        for i, (_, words) in enumerate(known):
            for at, pair in enumerate(zip(words, words[1:])):
                if not _COMMON.issuperset(pair):
                    self.pairs.setdefault(pair, []).append((i, at))

    def _norm(self, bag: Counter) -> float:
        return math.sqrt(sum((n * self.idf.get(w, self.unknown)) ** 2 for w, n in bag.items()))

    def _cosine(self, i: int, words: Sequence[str]) -> float:
        """Of a notice and a passage; 0 if the passage lacks a number of the notice, as that makes another version."""
        bag = Counter(words)
        if not self.numbers[i] <= bag.keys():
            return 0.0
        return sum(n * bag[w] * self.idf[w] ** 2 for w, n in self.bags[i].items()) / (self.norms[i] * self._norm(bag))

    def best(self, text: str) -> tuple[float, str]:
        """The highest cosine of a notice with a passage of its length anywhere in the text, and its licence.

        Every passage is tried in which a word pair of the notice falls into
        place, repeated ones once. Ties go to the earlier passage, as licence
        texts begin with their own name and may mention other licences later.
        """
        words = _words(text)
        starts: dict[int, set[int]] = {}
        for at, pair in enumerate(zip(words, words[1:])):
            for i, place in self.pairs.get(pair, ()):
                starts.setdefault(i, set()).add(max(at - place, 0))
        numbers = {w for w in words if w[0].isdigit()} if starts else set()
        top = (0.0, 0, "")
        for i, found in starts.items():
            if not self.numbers[i] <= numbers:
                continue
            passages: dict[tuple[str, ...], int] = {}
            for start in sorted(found):
                passages.setdefault(tuple(words[start : start + self.sizes[i]]), start)
            for passage, start in passages.items():
                top = max(top, (round(self._cosine(i, passage), 6), -start, self.names[i]))
        return top[0], top[2]


def read_notices(table: DataFrame) -> dict[str, list[str]]:
    """Notices to look for from a table ``licence, text``, each of two words or more."""
    notices: dict[str, list[str]] = {}
    for r in table.select("licence", "text").where("licence is not null and text is not null").collect():
        notices.setdefault(r["licence"], []).append(r["text"])
    return notices


def recognise_notices(files: DataFrame, notices: dict[str, list[str]] = NOTICES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path, notice, cosine``: the licence of the notice that best matches a passage anywhere in each file, else nulls."""
    ship_package(files.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in batches:
            found = []
            for text in batch.column(1):
                best = index.best(text.as_py() or "")
                found.append(best if best[0] >= min_cosine else (None, None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[1] for f in found], pa.string()), pa.array([f[0] for f in found], pa.float64())],
                ["path", "notice", "cosine"],
            )

    return files.select("path", "text").mapInArrow(scan, "path string, notice string, cosine double")


def assign_licences(files: DataFrame, **options) -> DataFrame:
    """``path, licence, cosine, origin`` for every file.

    ``origin`` is ``own`` for a notice in the file itself, else the directory
    whose licence file applies, or null when no directory above has one. Paths
    are relative with single slashes; a null path has no directory. Where a
    directory holds several licence files the first by path counts.
    """
    noted = recognise_notices(files, **options).withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    granted = (
        noted.where(F.col("notice").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min_by("notice", "path").alias("licence"))
    )
    # Each directory once, with all directories above it: "a/b" has "a/b", "a" and "".
    folders = noted.where("notice is null and path is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = above.distinct().join(granted, "above").groupBy("folder").agg(F.max_by(F.struct("licence", "above"), F.length("above")).alias("from"))
    own = F.col("notice").isNotNull()
    return noted.join(nearest, "folder", "left").select(
        "path",
        F.when(own, F.col("notice")).otherwise(F.col("from.licence")).alias("licence"),
        "cosine",
        F.when(own, F.lit("own")).otherwise(F.col("from.above")).alias("origin"),
    )
