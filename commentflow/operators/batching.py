"""Model batches of texts of similar length, which need little padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.scoring import MAX_CONTENT_TOKENS
from commentflow.functions.text import words
from commentflow.operators.backends import PythonModel, score_texts
from commentflow.session import ship_package

MAX_TOKENS = 8192
MIN_MAX_TOKENS = MAX_CONTENT_TOKENS + 2  # one text of full length has to fit
BATCHES_PER_TASK = 50  # at least: the last batch of a task may be small


def score_by_length(texts: DataFrame, model: PythonModel, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``texts`` with ``batch, n_tokens, logit0, logit1, error``, scored in batches of similar length.

    A batch takes as much room as its number of texts times its longest one,
    padding included, and that is ``max_tokens`` at most. Each batch is one
    call of the model; if it fails, its texts are scored one by one. Texts are
    dealt out by length, equal lengths by chance, and every task fills its
    batches in ascending order. Null texts count as empty ones.
    """
    if max_tokens < MIN_MAX_TOKENS:
        raise ValueError(f"a batch must have room for {MIN_MAX_TOKENS} tokens")
    ship_package(texts.sparkSession)
    n_tokens = F.least(F.size(words(F.coalesce("text", F.lit("")))), F.lit(MAX_CONTENT_TOKENS)) + 2
    sized = texts.withColumn("n_tokens", n_tokens)
    total = sized.agg(F.sum("n_tokens")).first()[0] or 0
    n_tasks = max(1, total // (max_tokens * BATCHES_PER_TASK))
    text_at, size_at = sized.columns.index("text"), sized.columns.index("n_tokens")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Regroup the sorted rows into batches as large as the limit allows."""
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            sizes, start = rest.column(size_at).to_numpy(), 0
            while start < len(sizes):
                room = np.arange(1, len(sizes) - start + 1) * sizes[start:]
                n = int(np.searchsorted(room, max_tokens, side="right"))
                if start + n == len(sizes):
                    break  # more rows may fit
                yield rest.slice(start, n)
                start += n
            rest = rest.slice(start)
        if rest is not None and len(rest):
            yield rest

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for i, batch in enumerate(fill(batches)):
            found = score_texts(model, [t or "" for t in batch.column(text_at).to_pylist()])
            columns = [pa.array([first + i] * len(batch), pa.int64()), *(pa.array(found[c].tolist(), t) for c, t in kinds.items())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "batch", *kinds])

    kinds = {"logit0": pa.float64(), "logit1": pa.float64(), "error": pa.string()}
    dealt = sized.repartitionByRange(n_tasks, "n_tokens", F.xxhash64("text")).sortWithinPartitions("n_tokens")
    return dealt.mapInArrow(score, f"{sized.schema.toDDL()}, batch bigint, logit0 double, logit1 double, error string")


def padding_share(scored: DataFrame) -> float:
    """How much of all batches is padding, from 0 to 1."""
    sizes = scored.groupBy("batch").agg((F.count(F.lit(1)) * F.max("n_tokens")).alias("room"), F.sum("n_tokens").alias("used"))
    room, used = sizes.agg(F.sum("room"), F.sum("used")).first()
    return 1 - used / room if room else 0.0
