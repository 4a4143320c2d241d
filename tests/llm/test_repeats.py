import hashlib
import random
from collections import Counter

import pytest

from commentflow.llm.repeats import remove_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = {}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[k] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search(make_docs, seed):
    rng = random.Random(seed)
    some = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [some(n) for n in (390, 400, 401, 460, 900, 1500)]
    texts = [some(rng.randint(0, 300)) + rng.choice(shared)[rng.choice([0, 0, 3, 70]) :] + some(rng.randint(0, 300)) for _ in range(60)]
    base = some(2500)
    for _ in range(40):  # copies with a few letters changed
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = "x"
        texts.append("".join(copy))
    texts += [None, "", "ab" * 700, "a" * 399, "a" * 400, "a" * 401, some(600), "q" + some(500) * 2, base, base]
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in remove_repeats(make_docs(texts)).collect()}
    want = plain(texts, 400)
    assert {i: (got[i], want[i], (texts[i] or "")[:30]) for i in want if got[i] != want[i]} == {}


def test_no_rows_and_repeated_ids(make_docs):
    assert remove_repeats(make_docs(["a"]).where("false")).count() == 0
    text = "some words " * 50
    rows = remove_repeats(make_docs([(1, text), (1, text), (None, "short")])).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 550, 550]
