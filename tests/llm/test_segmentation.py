import math
from collections import Counter

import numpy as np

from commentflow.llm.segmentation import PieceSampler, default_model, join_pieces, sample_pieces

ODD = ["", " ", "  two  spaces ", "line\nbreak \n x", "\u2581 \u2581x", "日本語 😀 é e\u0301", "\x00\x7f\u2028", chr(0x10FF41) + "a", "x" * 3000, " the river" * 4000]


def test_decoding_is_lossless_and_keyed(spark, make_docs):
    docs = make_docs([*ODD, None])
    a = join_pieces(sample_pieces(docs, default_model()), default_model())
    assert a.where("not (decoded <=> text)").count() == 0
    first = {r["doc_id"]: r["pieces"] for r in a.collect()}
    again = {r["doc_id"]: r["pieces"] for r in sample_pieces(docs.repartition(1).orderBy("text"), default_model()).collect()}
    assert first == again
    other = {r["doc_id"]: r["pieces"] for r in sample_pieces(docs, default_model(), seed=5).collect()}
    assert first[9] != other[9]
    assert sample_pieces(docs.where("false"), default_model()).count() == 0


def test_samples_follow_the_lattice():
    """The share of each segmentation of a short word equals its weight among all of them."""
    sampler = PieceSampler(default_model(), 0.3, 1)
    word, weights = "river", {}

    def walk(i, path, weight):
        if i == len(word):
            weights[tuple(path)] = math.exp(weight)
        for j in range(i + 1, len(word) + 1):
            if word[i:j] in sampler.pieces:
                piece, w = sampler.pieces[word[i:j]]
                walk(j, [*path, piece], weight + w)

    walk(0, [], 0.0)
    n = 60_000
    seen = Counter(tuple(x) for x in sampler.encode(np.arange(n), [word] * n))
    assert set(seen) <= set(weights)
    for path, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(seen[path] / n - share) < 5 * math.sqrt(share / n) + 1e-4
