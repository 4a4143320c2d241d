import itertools
import math
import random
from collections import Counter

from commentflow.operators.tones import learn_tones, restore_tones, right_by_frequency
from commentflow.session import work_dir

FORMS = {"ma": ["ma", "má", "mà", "mả"], "da": ["da", "đã", "đá"], "an": ["ăn", "ân", "an"], "ti": ["tí"]}
BARE = {w: b for b, ws in FORMS.items() for w in ws}


def weight(chosen, n, pairs, behind):
    """The logarithm of a choice's weight; unknown words have none and begin anew."""
    total, before = 0.0, None
    for w in chosen:
        if w in n:
            share = n[w] / n.total()
            total += math.log((pairs[before, w] + share) / (behind[before] + 1) if before else share)
        before = w if w in n else None
    return total


def test_chooses_the_heaviest_forms(spark):
    rng = random.Random(7)
    some = lambda k: [rng.choice(list(BARE)) for _ in range(rng.randint(0, k))]
    # Made-up comments, in which some words like to follow others.
    training = [some(8) + rng.choice([["đã", "ăn"], ["má", "ăn", "tí"], []]) for _ in range(60)]
    n = Counter(w for t in training for w in t)
    pairs = Counter(p for t in training for p in itertools.pairwise(t))
    behind = Counter(a for t in training for a, _ in itertools.pairwise(t))
    folder = work_dir(spark, "tones")
    learn_tones(spark.createDataFrame([(" ".join(t).upper() if i % 2 else " ".join(t),) for i, t in enumerate(training)], "comment string"), folder)

    texts = [some(5) for _ in range(40)] + [[], ["lạ"], ["đã", "lạ", "ăn", "má"], ["lạ", "lạ"]]
    rows = restore_tones(spark, spark.createDataFrame([(i, "  ".join(t)) for i, t in enumerate(texts)], "id int, comment string"), folder, "id").collect()
    assert len(rows) == len(texts)
    for r in rows:
        options = itertools.product(*[[f for f in FORMS[BARE[w]] if f in n] if w in BARE else ["la"] for w in texts[r["id"]]])
        best = max(weight(o, n, pairs, behind) for o in options)
        assert math.isclose(r["log_weight"], best, abs_tol=1e-9)
        assert math.isclose(weight(r["restored"].split(), n, pairs, behind), best, abs_tol=1e-9)
        assert len(r["restored"].split()) == len(texts[r["id"]])
    frequent = {max((w for w in ws if w in n), key=lambda w: (n[w], w)) for ws in FORMS.values()}
    marked = [w for t in texts for w in t]
    assert right_by_frequency(spark, spark.createDataFrame([(" ".join(marked),)], "comment string"), folder) == sum(w in frequent for w in marked)
