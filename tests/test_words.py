import math
import random
from collections import Counter
from commentflow.operators.drift import word_drift


def plain_segments(text, compounds):
    words, out, n = text.split(), [], 0
    while words:
        sizes = [k for k in range(len(words), 1, -1) if "_".join(words[:k]).lower() in compounds]
        size = sizes[0] if sizes else 1
        out.append("_".join(words[:size]))
        n += size > 1
        words = words[size:]
    return " ".join(out), n


def test_drift_equals_its_definition(spark):
    rng = random.Random(2)
    text = lambda vocabulary: " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 12)))
    corpus = [text("abcdefgh") for _ in range(30)]
    intake = [(d, text("abcdeXYz")) for d in range(1, 5) for _ in range(6)] + [(9, "  "), (10, "new words"), (11, " ".join(corpus))]
    frame = spark.createDataFrame(intake, "d int, comment string").selectExpr("make_date(2026, 6, d) AS day", "comment")
    known = Counter(w for t in corpus for w in t.lower().split())

    def expected(day, known):
        own = Counter(w for d, t in intake for w in t.lower().split() if d == day)
        n, total, out = sum(own.values()), sum(known.values()), 0
        for w in own | known:
            p, q = own[w] / n, known[w] / total if total else 0
            out += sum(x * math.log2(2 * x / (p + q)) for x in (p, q) if x) / 2
        return n, sum(c for w, c in own.items() if w not in known) / n, out if total else None

    for texts, counts in ((corpus, known), ([""], Counter())):
        rows = word_drift(frame, spark.createDataFrame([(t,) for t in texts], "comment string")).collect()
        assert {r["day"].day for r in rows} == {1, 2, 3, 4, 10, 11}
        for r in rows:
            n, unseen, divergence = expected(r["day"].day, counts)
            assert r["n_words"] == n and math.isclose(r["unseen_share"], unseen)
            assert r["divergence"] == divergence if divergence is None else math.isclose(r["divergence"], divergence, abs_tol=1e-12)
