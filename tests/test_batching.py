import numpy as np
import pytest

from commentflow.operators.backends import FailingModel, PythonModel, standin_predict
from commentflow.operators.batching import padding_share, score_by_length


def counting_model():
    """The stand-in model, with the number of texts of each call as first logit."""

    class Counting(PythonModel):
        def key(self):
            return "counting"

        def load(self):
            return lambda texts: np.stack([np.full(len(texts), len(texts)), standin_predict(texts)[:, 1]], axis=1)

    return Counting()


def plain_batches(sizes, limit):
    out = []
    for n in sorted(sizes):
        if not out or (len(out[-1]) + 1) * n > limit:
            out.append([])
        out[-1].append(n)
    return out


@pytest.mark.parametrize("limit", [256, 2000])
def test_batches_are_full_and_change_no_score(spark, limit):
    texts = ["word " * (i * i % 300) + "end" * (i % 3) for i in range(2500)] + [None, "", "a\u00a0b"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = score_by_length(frame, counting_model(), limit).collect()
    assert {r["id"]: r["logit1"] for r in rows} == dict(enumerate(standin_predict([t or "" for t in texts])[:, 1]))
    batches = {}
    for r in rows:
        batches.setdefault(r["batch"], []).append(r)
        assert r["n_tokens"] == min(len((texts[r["id"]] or "").split()), 254) + 2
    room = {b: len(x) * max(r["n_tokens"] for r in x) for b, x in batches.items()}
    assert max(room.values()) <= limit
    assert all(r["logit0"] == len(x) for x in batches.values() for r in x)  # one call for each batch
    plain = plain_batches([r["n_tokens"] for r in rows], limit)
    assert len(batches) <= 1.1 * len(plain) + 50
    assert sum(room.values()) <= 1.1 * sum(len(x) * x[-1] for x in plain)
    share = padding_share(spark.createDataFrame([(r["batch"], r["n_tokens"]) for r in rows], "batch bigint, n_tokens int"))
    assert np.isclose(share, 1 - sum(r["n_tokens"] for r in rows) / sum(room.values()))


def test_failing_texts_fail_alone(spark):
    frame = spark.createDataFrame([(1, "fine"), (2, "bad \ufffd"), (3, "fine too")], "id int, text string")
    assert {r["id"]: r["error"] for r in score_by_length(frame, FailingModel()).collect()} == {1: None, 2: "model_error", 3: None}
    assert score_by_length(frame.where("false"), FailingModel()).count() == 0
    with pytest.raises(ValueError):
        score_by_length(frame, FailingModel(), 100)
