import itertools
import random

import pytest

from commentflow.operators.campaigns import repost_campaigns, thread_opinion
from commentflow.operators.components import connected_components
from commentflow.operators.similar_sets import candidate_pairs, similar_pairs


@pytest.mark.parametrize("min_jaccard", [0.8, 0.5, 1.0])
def test_similar_pairs_equal_brute_force(spark, min_jaccard):
    rng = random.Random(8)
    sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(120)]
    sets += [set(range(n)) for n in (15, 20, 25, 35, 45)] + [set(range(100, 100 + n)) for n in (4, 5)]
    frame = spark.createDataFrame([(i, list(map(str, s))) for i, s in enumerate(sets)], "set_id int, items array<string>")
    got = {tuple(sorted((r["a"], r["b"]))): r["jaccard"] for r in similar_pairs(frame, min_jaccard).collect()}
    expected = {(i, j): len(a & b) / len(a | b) for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)}
    assert got == {k: v for k, v in expected.items() if v >= min_jaccard}


def test_frequent_items_make_few_candidates(spark):
    """Made-up sets of frequent items that share a few each, and none nearly all."""
    rng = random.Random(10)
    sets = [(i, [str(w) for w in rng.sample(range(200), rng.randint(8, 40))]) for i in range(2000)]
    frame = spark.createDataFrame(sets, "id bigint, items array<string>")
    assert candidate_pairs(frame, 0.8).count() < len(sets) / 10


def test_only_sets_that_met_are_shuffled(spark):
    frame = spark.createDataFrame([(i, [f"{i // 2}-{j}" for j in range(9 + i % 2)]) for i in range(100)], "set_id int, items array<string>")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the sets were many
    try:
        pairs = similar_pairs(frame, 0.8)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert pairs.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("LeftSemi, BuildRight") == 2


def plain_campaigns(comments):
    sets = {(u, p): set(c.lower().split()) for u, p, c in comments}
    sets = {k: s for k, s in sets.items() if len(s) >= 5}
    groups = {k: {k} for k in sets}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and groups[a] is not groups[b]:
            whole = groups[a] | groups[b]
            groups.update(dict.fromkeys(whole, whole))
    out = []
    for k, g in groups.items():
        threads = {u.rsplit("/page-", 1)[0] for u, _ in g}
        if len(threads) > 1:
            out.append((*k, *min(g), len(g), len(threads)))
    return sorted(out)


def test_campaigns_equal_brute_force(spark):
    rng = random.Random(9)
    words = [f"tu{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    comments = []
    for _ in range(25):  # made-up comments, each posted again with a word changed now and then
        text = rng.sample(words, rng.randint(3, 12))
        for _ in range(rng.randint(1, 6)):
            if rng.random() < 0.5:
                text = [*text]
                text[rng.randrange(len(text))] = rng.choice(words)
            url = f"http://forum/{rng.randint(1, 4)}/page-x/page-{rng.randint(1, 3)}"
            comments.append((url, len(comments), " ".join(text).upper() if rng.random() < 0.2 else " ".join(text)))
    comments += [("http://forum/1/page-1", 900, ""), ("http://forum/2/page-1", 901, "")]
    got = repost_campaigns(spark.createDataFrame(comments, "url string, pos int, comment string")).collect()
    assert sorted((r["url"], r["pos"], *tuple(r)[3:]) for r in got) == plain_campaigns(comments) != []
    assert {(r["url"], r["pos"], r["comment"]) for r in got} <= set(comments)


def test_thread_opinion(spark):
    threads = spark.createDataFrame([(1,), (2,), (3,)], "thread_id bigint")
    rows = [(1, 1, 0.8, None, True), (1, 0, 0.2, None, False), (1, None, None, "no_comment", False), (2, 1, 0.6, None, True)]
    scored = spark.createDataFrame(rows, "thread_id bigint, prediction int, p1 double, error string, planted boolean")
    got = {r["thread_id"]: tuple(r)[1:] for r in thread_opinion(threads, scored).collect()}
    assert got == {1: (2, 1, 0.5, 0.5, 0.0, 0.2), 2: (1, 1, 1.0, 0.6, None, None), 3: (0, 0, None, None, None, None)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (5, 5)], "a bigint, b bigint")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 200: 100}
