"""Stupid-backoff language model scores, with counts of the whole corpus.

A pair of words seen at least ``min_count`` times scores its count over that of
its first word; any other word scores its own share of the corpus times
``backoff``. Pairs below the cut-off count as unseen, so what only one document
holds doesn't vouch for itself.

Documents are dealt into blocks. A block asks once for each different word and
pair in it, with its own count, and gets the count in the whole corpus back.
The counting is spread over ranges of the hashes of words and pairs, so tasks
stay small however large the corpus is, and only packed hashes and counts are
sent around.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.hashing import GOLDEN, mix, word_hashes
from commentflow.session import checkpoint_root, ship_package
from commentflow.sources.tables import read_table

BACKOFF = 0.4
MIN_COUNT = 2
START = np.uint64(1)  # stands before the first word of a text
BLOCK_BYTES = 4_000_000  # of text in a block
RANGE_BYTES = 16_000_000  # of text for each range of hashes that is counted in one go


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes() if len(counts) else b""


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}") if n else np.zeros(0, np.uint8)


class _Block:
    """The words of a block's texts in a row, and its different words and pairs by hash."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        found = [None if t is None else np.concatenate([[START], word_hashes(t)]).astype(np.uint64) for t in texts.to_pylist()]
        sizes = np.array([0 if w is None else len(w) for w in found], np.int64)
        words = np.concatenate([np.zeros(0, np.uint64), *[w for w in found if w is not None]])
        begins = np.zeros(len(words), bool)
        begins[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        self.n_texts = len(sizes)
        self.at = np.flatnonzero(~begins)  # words, without the starts of texts
        self.text_of = np.repeat(np.arange(len(sizes)), sizes)[self.at]
        pairs = mix(words[self.at - 1] + mix(words[self.at] + GOLDEN))
        self.keys, self.places, self.counts = np.unique(np.concatenate([words, pairs]), return_inverse=True, return_counts=True)
        self.n_places = len(words)

    def bounds(self, n_ranges: int) -> np.ndarray:
        """Where each of ``n_ranges`` equal ranges of hashes begins in ``keys``, and the end."""
        starts = [2**64 * i // n_ranges for i in range(n_ranges)]
        return np.append(np.searchsorted(self.keys, np.array(starts, np.uint64)), len(self.keys))


def score_documents(docs: DataFrame, backoff: float = BACKOFF, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per document: ``doc_id, n_words, score, mean_score`` (natural logarithms).

    Words are runs between ASCII white space with A-Z lower-cased. Documents
    without words score 0 with a null mean. Every row counts in the corpus, also
    where ids or texts repeat. Words and pairs are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_ranges = 1 + size // BLOCK_BYTES, 1 + size // RANGE_BYTES
    blocks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"))

    def ask(texts: pa.Table) -> pa.Table:
        block = _Block(texts["text"])
        bounds = block.bounds(n_ranges)
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({
            "block": pa.array([texts["block"][0].as_py()] * n_ranges, pa.int64()),
            "range": pa.array(range(n_ranges), pa.int64()),
            "keys": pa.array([block.keys[p].tobytes() for p in parts], pa.binary()),
            "counts": pa.array([_packed(block.counts[p]) for p in parts], pa.binary()),
        })

    def count(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in asked["keys"].to_pylist()]
        own = [_unpacked(c, len(k)) for c, k in zip(asked["counts"].to_pylist(), keys)]
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, np.concatenate(own)).astype(np.int64)[places]
        answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": asked["block"], "range": asked["range"], "counts": pa.array(map(_packed, answers), pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(texts["text"])
        sizes = np.diff(block.bounds(n_ranges))
        parts = answers.sort_by("range")["counts"].to_pylist()
        logs = np.concatenate([_unpacked(c, n).astype(np.float64) for c, n in zip(parts, sizes)])[block.places]
        of_word, of_pair = logs[: block.n_places], logs[block.n_places :]
        seen = of_pair >= min_count
        logs = np.log(np.where(seen, of_pair / of_word[block.at - 1], of_word[block.at]))
        per_text = lambda values=None: np.bincount(block.text_of, values, block.n_texts)
        return pa.table({
            "doc_id": texts["doc_id"],
            "n_words": pa.array(per_text().astype(np.int64)),
            "n_unseen": pa.array(per_text(~seen).astype(np.int64)),
            "logs": pa.array(per_text(logs).astype(np.float64)),
        })

    asked = blocks.groupBy("block").applyInArrow(ask, "block bigint, range bigint, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(count, "block bigint, range bigint, counts binary")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = (
        blocks.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"doc_id {id_type}, n_words bigint, n_unseen bigint, logs double")
        .checkpoint()
    )
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    return scored.select(
        "doc_id", "n_words", (F.col("logs") + F.col("n_unseen") * F.log(F.lit(backoff / total))).alias("score")
    ).withColumn("mean_score", F.when(F.col("n_words") > 0, F.col("score") / F.col("n_words")))


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a word pair model of the whole corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))
