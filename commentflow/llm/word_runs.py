"""Periodic runs: stretches in which the same words come again and again, as stuck generators and scrapers leave them.

The word ids of a batch of texts are compressed into a grammar by recursive
pairing: pairs of neighbours that are frequent become new symbols, round by
round, until each text is one symbol. A run lies whole inside some symbol, on
both sides of the place where its two halves meet. So each symbol is searched
for runs across that place once, however often it occurs; what is found is
carried to all places that derive from the symbol, and of runs that lie in
longer ones of their period only the longest stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.llm.hashing import GOLDEN, mix, run_hashes
from commentflow.session import ship_package

MIN_WORDS = 24
MIN_REPEATS = 3
BATCH_CHARS = 2_000_000
CANDIDATES = 1 << 21  # pairs of places compared at once
PRIMES = (2147483629, 2147483587)

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Symbols(NamedTuple):
    """Where symbols of the grammar occur: the symbol, its first word, where its halves meet, its end."""

    name: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray

    def at(self, rows: np.ndarray) -> Symbols:
        return Symbols(*(x[rows] for x in self))


class Comparer:
    """Compares stretches of a sequence by sums modulo two primes, in constant time each."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums, self.powers = [], []
        for i, prime in enumerate(PRIMES):
            powers = np.ones(1, np.int64)
            step = 1_000_003 + i
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * step % prime])
                step = step * step % prime
            values = (mix(words.astype(np.uint64) + GOLDEN) >> np.uint64(34)).astype(np.int64)
            self.sums.append(np.concatenate([[0], np.cumsum(values * powers[: len(words)] % prime)]) % prime)
            self.powers.append(powers)

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` equal those from ``b``, where ``a <= b``."""
        out = np.ones(len(a), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            out &= (sums[a + size] - sums[a]) % prime * powers[b - a] % prime == (sums[b + size] - sums[b]) % prime
        return out

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``most`` at most, agree from ``a`` and ``b`` on (or before them)."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            size = (low + high + 1) // 2
            same = self.same(a - size, b - size, size) if back else self.same(a, b, size)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low


def pair_up(words: np.ndarray, text_of: np.ndarray) -> Symbols:
    """All symbols of the texts' grammar, wherever they occur.

    In each round a pair is replaced where it is more frequent than the pairs
    that overlap it. Frequencies count by their power of two and equals are
    ordered by chance, so that the number of rounds grows with the logarithm
    of the longest text.
    """
    names, next_name = words.astype(np.int64), int(words.max(initial=0)) + 1
    places, text_ends = np.arange(len(words)), np.append(np.flatnonzero(np.diff(text_of)) + 1, len(words))
    ends = text_ends[np.searchsorted(text_ends, places, side="right")]  # where the text of each symbol ends
    found = []
    while True:
        whole = np.append(places[1:], 0) < ends  # has a right neighbour in its text
        whole[-1:] = False
        at = np.flatnonzero(whole)
        if not len(at):
            break
        _, pair, counts = np.unique(names[at] << 32 | names[at + 1], return_inverse=True, return_counts=True)
        luck = mix((np.arange(len(counts)) + next_name).astype(np.uint64))
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((luck, np.frexp(counts)[1]))] = np.arange(1, len(counts) + 1)
        score = np.zeros(len(names), np.int64)
        score[at] = rank[pair]
        # Neighbouring equal pairs, as in a word said many times, are taken every second time.
        heads = np.flatnonzero(np.diff(score, prepend=-1))
        level = score[heads]
        top = (level > np.append(0, level[:-1])) & (level > np.append(level[1:], 0))
        sizes = np.diff(heads, append=len(score))
        offset = np.arange(len(score)) - np.repeat(heads, sizes)
        chosen = np.flatnonzero(np.repeat(top, sizes) & (offset % 2 == 0))

        after = np.append(places, len(words))[np.minimum(chosen + 2, len(places))]
        new = next_name + score[chosen]
        found.append(Symbols(new, places[chosen], places[chosen + 1], np.minimum(after, ends[chosen])))
        names[chosen] = new
        next_name += len(counts) + 1
        keep = np.ones(len(names), bool)
        keep[chosen + 1] = False
        names, places, ends = names[keep], places[keep], ends[keep]
    return Symbols(*map(np.concatenate, zip(*found))) if found else Symbols(*[np.zeros(0, np.int64)] * 4)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` things of each row: the row and the thing's number from 0."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _runs_across(symbols: Symbols, words: np.ndarray, text_of: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple]:
    """``row, start, end, period`` of runs across the middles of symbols, as far as the symbols go.

    At least half of a run lies on one side of the middle. There, the words
    next to the middle come again one period away.
    """
    near = max(1, min_words * (min_repeats - 2) // (2 * min_repeats))
    compare = Comparer(words)
    grams = run_hashes(words.astype(np.uint64), near)
    grams = mix(grams + text_of[: len(grams)].astype(np.uint64) * GOLDEN)
    _, gram = np.unique(grams, return_inverse=True)
    keys = gram * len(words) + np.arange(len(gram))  # a kind of gram and its place
    order = np.sort(keys)
    longest = (symbols.end - symbols.start) // min_repeats
    for side in (1, -1):
        own = symbols.middle if side > 0 else symbols.middle - near
        inside = np.flatnonzero((own >= symbols.start) & (own + near <= symbols.end))
        own = own[inside]
        first, last = (own + 1, own + longest[inside]) if side > 0 else (own - longest[inside], own - 1)
        kind = gram[own] * len(words)
        first = np.searchsorted(order, kind + np.maximum(first, symbols.start[inside]))
        last = np.searchsorted(order, kind + np.minimum(last, symbols.end[inside] - near), side="right")
        counts = np.maximum(last - first, 0)
        stops = np.searchsorted(np.cumsum(counts), np.arange(CANDIDATES, counts.sum() + CANDIDATES, CANDIDATES), side="right")
        for a, b in zip(np.append(0, stops[:-1] + 1), np.minimum(stops + 1, len(counts))):
            row, nth = _spread(counts[a:b])
            row += a
            period = np.abs(order[first[row] + nth] % len(words) - own[row])
            row = inside[row]
            part = symbols.at(row)
            size = np.maximum(near, -(-period * (min_repeats - 2) // 2))
            left = part.middle if side > 0 else part.middle - period
            begin = left if side > 0 else left - size
            fits = (begin >= part.start) & (begin + period + size <= part.end)
            row, period, left, begin, size = (x[fits] for x in (row, period, left, begin, size))
            fits = compare.same(begin, begin + period, size)
            row, period, left = row[fits], period[fits], left[fits]
            start = left - compare.reach(left, left + period, left - symbols.start[row], back=True)
            end = left + period + compare.reach(left, left + period, symbols.end[row] - left - period)
            fits = end - start >= np.maximum(min_words, min_repeats * period)
            yield row[fits], start[fits], end[fits], period[fits]


def find_runs(words: np.ndarray, text_of: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, ...]:
    """``start, end, period`` of all runs, by start and period, in the word ids of texts on end.

    ``text_of`` numbers the text of each word in ascending order; runs never
    leave their text. A run repeats its smallest period ``min_repeats`` times
    (3 at least) and has ``min_words`` words or more.
    """
    none = (np.zeros(0, np.int64),) * 3
    # In a run, so many words in a row come again one period later: other texts have no run.
    again = min_words - min_words // min_repeats
    if len(words) < min_words:
        return none
    grams = run_hashes(words.astype(np.uint64), again)
    owner = text_of[: len(grams)]
    grams = mix(grams + owner.astype(np.uint64) * GOLDEN)[owner == text_of[again - 1 :]]
    owner = owner[owner == text_of[again - 1 :]]
    order = np.argsort(grams)
    repeated = np.unique(owner[order[1:]][grams[order[1:]] == grams[order[:-1]]])
    place = np.flatnonzero(np.isin(text_of, repeated))
    if not len(place):
        return none
    words, text_of = words[place], text_of[place]

    symbols = pair_up(words, text_of)
    symbols = symbols.at(np.flatnonzero(symbols.end - symbols.start >= min_words))
    symbols = symbols.at(np.argsort(symbols.name, kind="stable"))
    heads = np.flatnonzero(np.diff(symbols.name, prepend=-1))
    times = np.diff(heads, append=len(symbols.name))
    found = _runs_across(symbols.at(heads), words, text_of, min_words, min_repeats)
    row, start, end, period = map(np.concatenate, zip((np.zeros(0, np.int64),) * 4, *found))

    def smallest_period(group, start, end, period):
        order = np.lexsort((period, end, start, group))
        same = [np.diff(x[order], prepend=-1) == 0 for x in (group, start, end)]
        return order[~(same[0] & same[1] & same[2])]

    kept = smallest_period(row, start, end, period)
    row, start, end, period = (x[kept] for x in (row, start, end, period))

    # To every place where the symbol stands.
    run, nth = _spread(times[row])
    shift = symbols.start[heads[row[run]] + nth] - symbols.start[heads[row[run]]]
    start, end, period = start[run] + shift, end[run] + shift, period[run]

    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    longest = np.append(True, reach[1:] > np.maximum(reach[:-1], period[1:] * (len(words) + 1)))[: len(start)]
    start, end, period = start[longest], end[longest], period[longest]
    kept = smallest_period(np.zeros_like(start), start, end, period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, start))
    start, end = place[start[order]], place[end[order] - 1] + 1
    return start, end, period[order]


def _collapse(texts: list[str | None], min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without what its runs repeat."""
    words = [(t or "").encode().split() for t in texts]  # bytes split at ASCII white space alone
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    index = dict.fromkeys(chain.from_iterable(words))
    index = dict(zip(index, range(len(index))))
    ids = np.fromiter(map(index.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    text_of = np.repeat(np.arange(len(words)), sizes)
    start, end, period = find_runs(ids, text_of, min_words, min_repeats)

    first = np.cumsum(sizes) - sizes
    owner = text_of[start]
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    keep = np.cumsum(edges[:-1]) == 0
    for i in np.unique(owner):
        words[i] = [words[i][j] for j in np.flatnonzero(keep[first[i] : first[i] + sizes[i]])]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner], end - start, period)], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, text, runs`` for every row of ``docs (doc_id, text)``.

    ``runs`` lists start, length and period in words of every stretch of at
    least ``min_words`` words that repeats its smallest period ``min_repeats``
    times or more and can't be extended, by start and period. Words stand
    between ASCII white space. Of each run, ``text`` keeps the first period
    alone; its words are joined by single spaces.

    Null, empty and blank texts have no runs and come out empty. Rows are
    independent of each other, so repeated rows and ids give equal results.
    """
    if min_repeats < 3:
        raise ValueError("a run repeats its period three times at least")
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            group = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                runs, kept = _collapse(texts[a:b], min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), kept, runs], ["doc_id", "text", "runs"])

    return docs.mapInArrow(collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, runs array<{RUN}>")


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs in each document, its most often repeated one, and digests of all runs and of the rest."""
    # Runs come by start and period, so the first of equals stays.
    more = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
    ).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.aggregate("runs", F.lit(None).cast(RUN), more))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
