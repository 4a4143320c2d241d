import random
import re

from commentflow.llm.decontaminate import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items):
    out = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for name, item in items:
            v = words(item)
            n = min(10, len(v))
            runs = {tuple(v[j : j + n]) for j in range(len(v) - n + 1)} if v else set()
            for j in range(len(w) - n + 1) if v else ():
                if tuple(w[j : j + n]) in runs:
                    hit |= set(range(j, j + n))
                    found.add(str(name) if name is not None else "")
        out[i] = (len(w), len(hit), sorted(found), bool(hit))
    return out


def test_equals_a_plain_search(spark, make_docs):
    rng = random.Random(2)
    vocabulary = ["the", "of", "É", "Mill", "a1", "river", "naïve", "x"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.choice([1, 2, 3, 5, 9, 10, 11, 25]) + 3 * (i > 3))) for i in range(14)]
    items += [(3, items[3][1]), (4, None), (None, some(12)), (99, "..."), (10, "Mill"), (2, some(12)), (50, "the the the the the the the the the the the the")]
    texts = [some(rng.randint(0, 60)) for _ in range(30)]
    texts += [some(8) + " - " + (t or "") + "; " + some(3) for _, t in items] + [None, "", "!!", "the " * 400, some(5000)]
    mixed = lambda t: t and "".join(rng.choice((c, c.upper())) if c.isascii() else c for c in t)
    texts, items = [mixed(t) for t in texts], [(i, mixed(t)) for i, t in items]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in contamination(make_docs(texts), bench).collect()}
    assert got == plain(texts, items)


def test_copies_and_large_benchmarks(spark, make_docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    docs = make_docs([(1, item), (1, item), (None, "so " + item), (2, "three four five")])
    for limit in (0, 1000):  # 0: nothing is small enough to broadcast
        rows = sorted((r["doc_id"] or 0, r["n_hit"], r["n_items"]) for r in contamination(docs, bench, broadcast_rows=limit).collect())
        assert rows == [(0, 12, 1), (1, 12, 1), (1, 12, 1), (2, 0, 0)]


def test_empty_tables(spark, make_docs):
    bench = spark.createDataFrame([], "item_id bigint, text string")
    rows = contamination(make_docs(["a b"]), bench).collect()
    assert [(r["n_words"], r["contaminated"]) for r in rows] == [(2, False)]
    assert contamination(make_docs(["a"]).where("false"), bench).count() == 0


def test_capitals_do_not_split_words(spark, make_docs):
    bench = spark.createDataFrame([(1, "The old mill")], "item_id bigint, text string")
    rows = contamination(make_docs(["The USA won. I saw McDonald", "see THE OLD mILL"]), bench).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"]) for r in rows] == [(6, 0), (4, 3)]


def test_dropping_keeps_other_columns_as_they_are(spark, make_docs):
    bench = spark.createDataFrame([(1, "The old mill")], "item_id bigint, text string")
    docs = make_docs(["the old mill", None, "a new mill"]).selectExpr("*", "doc_id AS key", "'x' AS _text_key")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r["key"] for r in kept.collect()) == [1, 2]
