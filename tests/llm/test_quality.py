import random
import re
from collections import Counter

from commentflow.llm.quality import RULES, order_rules, measure_text, quality_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(runs)
    hit = {j for i, r in enumerate(runs) if n[r] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_equal_a_plain_count(make_docs):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "é", "#", "😀", " "]) for _ in range(rng.randint(0, 200))) for _ in range(80)]
    texts += [None, "", " \n ", "one", "a b c d e a b c d e", "x y\nx y\n\n\nx y", "w " * 3000, "\x0b\x0ca b\r\nb"]
    got = {r["doc_id"]: tuple(r)[2:] for r in measure_text(make_docs(texts)).select("doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_clean_prose_stays_and_junk_goes(make_docs):
    prose = "The small river runs past the old mill, and every spring its water carries seeds to the fields below."
    texts = [prose, prose.upper(), " ".join(w + "***" for w in prose.split()), "too short", None, "again and again we say it " * 5]
    rows = {r["doc_id"]: r for r in quality_cascade(make_docs(texts)).collect()}
    assert [rows[i]["kept"] for i in range(6)] == [True, False, False, False, False, False]
    assert all((r["failed_rule"] is None) == r["kept"] for r in rows.values())


def test_order_changes_no_verdict(make_docs):
    docs = make_docs(["word " * n for n in range(1, 40)] + [" ".join("abcdefghijklmnopqrstuvwxyz"[i:] for i in range(20))])
    a = {r["doc_id"]: r["kept"] for r in quality_cascade(docs).collect()}
    b = {r["doc_id"]: r["kept"] for r in quality_cascade(docs, RULES[::-1]).collect()}
    assert a == b and a[39]


def test_no_rows(make_docs):
    docs = make_docs(["x"]).where("false")
    assert quality_cascade(docs).count() == 0
    assert order_rules(docs) == list(RULES)
