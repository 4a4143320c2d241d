import random
import re

from commentflow.llm.similar_texts import choose_boundary, group_similar, keep_one_of_each, overlap, prefix_size


def plain(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return " ".join(words)


def test_equals_a_plain_comparison(make_docs):
    rng = random.Random(6)
    texts = [None, "", " \t", "One", "one", "a b c d", "A b\nc d", "a b c e"]
    for size in [5, 6, 7, 8, 9, 10, 12, 14, 16, 18, 20, 21, 25, 40, 60, 150]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [edited(rng, base, rng.choice([0, 1, 1, 2, 3, 5, 8])) for _ in range(14)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [f"{passage} " + " ".join(f"x{rng.randrange(10**6)}" for _ in range(rng.choice([3, 8, 10, 12, 30]))) for _ in range(40)]
    rng.shuffle(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(make_docs(texts)).collect()}
    assert got == plain(texts)


def test_edited_copies_of_one_text_need_several_rounds(make_docs, monkeypatch):
    """Copies on both sides of the threshold, all in the same lists, are grouped as by a plain comparison."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(80)]
    texts = [edited(rng, base, rng.choice([1, 2, 3, 4])) for _ in range(120)]
    monkeypatch.setattr("commentflow.llm.similar_texts.PAIRS_PER_ENTRY", 0)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_similar(make_docs(texts)).collect()}
    assert got == plain(texts)


def test_one_of_each_stays(spark, make_docs):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "other words here"), (4, None), (5, ""), (None, text), (None, "no id"), (None, "no id")]
    docs = make_docs(rows)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept.collect() if r["text"]) == [(0, "no id"), (1, text), (3, "other words here")]
    assert kept.where("text is null or text = \'\'").count() == 2
    assert keep_one_of_each(docs.where("false")).count() == 0


def test_sizes():
    assert [overlap(n, n) for n in (1, 4, 7)] == [1, 4, 6]
    assert [prefix_size(n) for n in (1, 4, 8)] == [1, 2, 3]
    assert choose_boundary({}) == 0 and choose_boundary({3: 10, 30: 5}) >= 3
