import random
import re

from pyspark.sql import functions as F

from commentflow.llm import personal_data
from commentflow.llm.personal_data import FEATURES, find_personal_data, redact, train_trees, with_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [f"{k}:{a}:{b}" for a, _, k, b in sorted(found)]


def test_base_spans_equal_a_plain_search(make_docs):
    """All values are made up for the test."""
    rng = random.Random(4)
    bits = ["a", "b.c", "@", "x-y", ".", "_", "%", " ", "-", "1", "25", "255", "256", "00", "+", "(", ")", "😀", "4111 1111 1111 1111", "1.2.3.4", "+1 (017) 555-7713", "ab@cd.ef", "é", "\n", "0000000000000000"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "9" * 30000, "a" * 30000 + "@", "a.b@" + "c." * 20000 + "d", "1." * 20000 + "1", "+1 " + "2 " * 20000]
    docs = make_docs(texts)
    got = with_spans(docs, find_personal_data(docs)).collect()
    for r in got:
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["base"]] == plain(texts[r["doc_id"]]), repr(texts[r["doc_id"]])[:200]


def test_secrets_are_learned_and_clean_text_stays(make_docs):
    """Credentials and numbers are made up for the test."""
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f'so the token = "{word(40)}" came by mail' for _ in range(60)] + [f"commit {word(40)} and 12{i} more" for i in range(60)]
    texts += ["The river ran past the mill in 1874 and 12 boats came.", None]
    texts += [f"call +1 (212) 555-{i:04} or a{i}@example.com" for i in range(60)]
    docs = make_docs(texts)
    rows = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert rows[0] == 'so the token = "<secret>" came by mail'
    assert rows[120] == texts[120] and rows[121] is None
    assert rows[125] == "call <phone> or <email>"
    assert redact(docs).columns == docs.columns
    assert redact(docs.where("false")).count() == 0


def test_trees_learn_from_every_example(spark, monkeypatch):
    """More made-up examples than one task takes: each half is scored by trees of the other, and the last trees fit all."""
    fitted = []

    class Classifier(personal_data.GBTClassifier):
        def fit(self, rows):
            fitted.append(rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Classifier)
    rows = spark.range(45_000).select(
        F.col("id").alias("key"), F.lit("secret").alias("kind"), F.lit(0).alias("start"), F.col("id").cast("string").alias("match"),
        (F.col("id") % 2).cast("int").alias("example"), *[(F.col("id") % 2).cast("double").alias(f) for f in FEATURES],
    )
    _, threshold = train_trees(rows, rounds=1)
    half = rows.where("pmod(xxhash64(match), 2) = 1").count()
    assert fitted == [half, 45_000 - half, 45_000]
    assert threshold > 0.5
