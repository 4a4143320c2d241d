import random

from commentflow.llm.line_dedup import drop_repeated_lines

LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, min_chars, min_documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    order = lambda i: (i is None, i or 0)
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        shared = lambda k: len(k) >= min_chars and len(holders[k]) >= min_documents
        kept = [x for x in lines if not shared(key(x)) or min(holders[key(x)], key=order) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def found(frame):
    return sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in frame.collect()), key=str)


def test_equals_a_plain_search(spark, make_docs):
    rng = random.Random(5)
    some = ["Old river mill", " old RIVER mill\t", "\u00a0old river mill", "short", "", "\u00c9t\u00e9 au bord", "\u00e9t\u00e9 au bord", "ten chars!", "nine char", "x" * 3000, "\x0bTEN CHARS!\r"]
    rows = [(rng.choice([*range(25), None]), "\n".join(rng.choice(some) for _ in range(rng.randint(1, 8)))) for _ in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "old river mill\n" * 5000), (0, rows[0][1]), rows[3], rows[3]]
    for min_chars, min_documents in ((10, 2), (1, 4)):
        assert found(drop_repeated_lines(make_docs(rows), min_chars, min_documents)) == plain(rows, min_chars, min_documents)


def test_first_holder_keeps_all_its_copies(spark, make_docs):
    rows = [(4, "a line to keep\nown\nA LINE TO KEEP"), (9, "a line to keep\nelse")]
    assert [r[1] for r in found(drop_repeated_lines(make_docs(rows)))] == [rows[0][1], "else"]


def test_no_rows(spark, make_docs):
    assert drop_repeated_lines(make_docs(["a"]).where("false")).count() == 0
