import random

import numpy as np
import pytest

from commentflow.llm.word_runs import collapse_runs, find_runs, run_report


def plain(words, min_words=24, min_repeats=3):
    """All runs by comparing each word with those one period before, period by period."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(min_words, min_repeats * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def odd_text(rng):
    """Words of which some stretches come again and again, with slips and runs inside runs."""
    kinds = rng.choice([1, 2, 3, 30])
    some = lambda n: [rng.randrange(kinds) for _ in range(n)]
    out = []
    for _ in range(rng.randint(0, 4)):
        unit = some(rng.randint(1, 12)) * rng.choice([1, 1, 5])
        stretch = (unit * 40)[: rng.randint(0, 130)]
        if stretch and rng.random() < 0.3:
            stretch[rng.randrange(len(stretch))] = 99
        out += some(rng.randint(0, 9)) + stretch
    return out


def test_equals_a_plain_search():
    rng = random.Random(4)
    for size in (1, 3, 40):
        for _ in range(60 if size < 40 else 12):
            texts = [odd_text(rng) for _ in range(size)]
            sizes = [len(t) for t in texts]
            starts = np.cumsum([0, *sizes])
            for limits in ((24, 3), (12, 4)):
                s, e, q = find_runs(np.array([w for t in texts for w in t], np.int64), np.repeat(np.arange(size), sizes), *limits)
                expected = [(a + b, c, d) for b, t in zip(starts.tolist(), texts) for a, c, d in plain(t, *limits)]
                assert list(zip(s.tolist(), (e - s).tolist(), q.tolist())) == expected


def test_long_runs():
    fibonacci = [0], [0, 1]
    while len(fibonacci[1]) < 3000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    twins = [bin(i).count("1") % 2 for i in range(4096)]  # no block comes three times in a row
    for words in ([7] * 5000, fibonacci[1], twins, [*range(900)] * 4 + [5]):
        s, e, q = find_runs(np.array(words), np.zeros(len(words), np.int64))
        assert list(zip(s.tolist(), (e - s).tolist(), q.tolist())) == plain(words)


def test_rows(spark, make_docs):
    loop = "so it goes " * 10
    docs = make_docs([(1, "Well\n" + loop + "on"), (1, None), (None, ""), (2, " a b  c\x1cd\t"), (3, loop), (3, loop)])
    rows = sorted(((r["doc_id"] or 0, r["text"], [tuple(x) for x in r["runs"]]) for r in collapse_runs(docs).collect()))
    assert rows == [
        (0, "", []), (1, "", []), (1, "Well so it goes on", [(1, 30, 3)]), (2, "a b c\x1cd", []),
        (3, "so it goes", [(0, 30, 3)]), (3, "so it goes", [(0, 30, 3)]),
    ]
    best = {r["doc_id"]: tuple(r)[1:6] for r in run_report(make_docs([(1, loop + "no " * 24), (2, "x")])).collect()}
    assert best == {1: (2, 30, 24, 1, 24000), 2: (0, None, None, None, None)}
    assert collapse_runs(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(docs, min_repeats=2)
