import math
import random
from collections import Counter

from commentflow.llm import language_model
from commentflow.llm.language_model import score_documents


def plain(texts):
    words, pairs, all_words = Counter(), Counter(), [(t or "").lower().split() for t in texts]
    for ws in all_words:
        words.update(ws)
        pairs.update(zip([None, *ws], ws))
    words[None] = sum(t is not None for t in texts)
    total = sum(n for w, n in words.items() if w)
    score = lambda a, b: pairs[a, b] / words[a] if pairs[a, b] >= 2 else 0.4 * words[b] / total
    return [sum(math.log(score(a, b)) for a, b in zip([None, *ws], ws)) for ws in all_words]


def test_equals_plain_scores(make_docs):
    texts = ["the river the mill", "The river ran", "a mill ran the mill", "the river the mill", None, "", "only here", "the " * 5000, "the river the mill"]
    rows = {r["doc_id"]: r for r in score_documents(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(plain(texts)):
        assert math.isclose(rows[i]["score"], want, abs_tol=1e-9)
        assert rows[i]["n_words"] == len((texts[i] or "").split())
    assert rows[4]["mean_score"] is None
    assert score_documents(make_docs(["a"]).where("false")).count() == 0


def test_counts_are_those_of_all_blocks(make_docs, monkeypatch):
    """Made-up texts over many blocks and ranges."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 5_000)
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randint(0, 60))) for _ in range(400)]
    rows = {r["doc_id"]: r["score"] for r in score_documents(make_docs(texts)).collect()}
    assert all(math.isclose(rows[i], want, abs_tol=1e-9) for i, want in enumerate(plain(texts)))
