"""Scoring of intake records: decode, take the comment, compute logits, label.

One output row per record; a record that cannot be scored keeps its row with an
``error`` reason and null scores, so a bad record never stops or alters a job.
The same functions serve batch DataFrames and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.messages import envelope_extract, envelope_parse, payload_decode
from commentflow.functions.scoring import DEFAULT_THRESHOLD, softmax2, threshold_label
from commentflow.operators.backends import StandInModel
from commentflow.sources.tables import RECORD_KEY

SCORE_COLUMNS = RECORD_KEY + ["value", "prediction", "p1", "error"]


def with_envelope(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``value`` (decoded payload) and the envelope columns ``text``, ``error``, ``is_json``."""
    return (
        df.withColumn("value", payload_decode(value_col))
        .withColumn("_json", envelope_parse("value"))
        .withColumn("_env", envelope_extract(F.col("value"), F.col("_json")))
        .withColumn("text", F.col("_env.text"))
        .withColumn("error", F.col("_env.error"))
        .withColumn("is_json", F.col("_env.is_json"))
        .drop("_env", "_json")
    )


def with_scores(df: DataFrame, backend=None, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score ``text`` where ``error`` is null; adds logits, ``p0``, ``p1``, ``prediction``.

    Rows that already carry an error pass a null text to the model, so a Python
    backend never sees them. A model failure sets ``error`` to ``model_error``.
    """
    backend = backend or StandInModel()
    scorable = F.when(F.col("error").isNull(), F.col("text"))
    out = df.withColumn("_logits", backend.logits(scorable))
    ok = F.col("error").isNull() & F.col("_logits.error").isNull()
    probs = softmax2(F.col("_logits.logit0"), F.col("_logits.logit1"))
    return (
        out.withColumn("error", F.coalesce(F.col("error"), F.col("_logits.error")))
        .withColumn("logit0", F.when(ok, F.col("_logits.logit0")))
        .withColumn("logit1", F.when(ok, F.col("_logits.logit1")))
        .withColumn("p0", F.when(ok, probs["p0"]))
        .withColumn("p1", F.when(ok, probs["p1"]))
        .withColumn("prediction", threshold_label(F.col("p1"), threshold))
        .drop("_logits")
    )


def distinct_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: exact replays (equal rows) collapse to one.

    Copies of a record are equal in every column, so a row-level distinct is
    a hash aggregate with map-side combining that also works on binary columns.
    Select only the needed ``columns`` so the shuffle carries nothing else.
    """
    cols = columns or messages.columns
    return messages.select(*cols).distinct()


def score_messages(
    messages: DataFrame,
    backend=None,
    threshold: float = DEFAULT_THRESHOLD,
    extra: list[str] | None = None,
    dedup: bool = True,
) -> DataFrame:
    """Score every distinct record of the topic.

    Returns ``topic, partition_id, msg_offset, value, prediction, p1, error`` plus
    ``text``, ``p0``, ``logit1`` and any ``extra`` record columns.
    """
    extra = [c for c in (extra or []) if c not in RECORD_KEY + ["msg_value"]]
    base = messages.select(*RECORD_KEY, *extra, "msg_value")
    if dedup:
        base = base.distinct()
    scored = with_scores(with_envelope(base), backend, threshold)
    return scored.select(*SCORE_COLUMNS, "text", "p0", "logit1", *extra)


def score_messages_narrow(
    messages: DataFrame,
    columns: list[str],
    backend=None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every record, then drop replays on the narrow result.

    Scoring is deterministic and replays are exact copies, so scoring before
    deduplicating gives the same rows while the shuffle carries only the key
    and ``columns`` (scores, error, text, record columns) instead of payloads.
    """
    extra = [c for c in messages.columns if c in columns and c not in RECORD_KEY]
    scored = with_scores(with_envelope(messages.select(*RECORD_KEY, *extra, "msg_value")), backend, threshold)
    return scored.select(*RECORD_KEY, *columns).distinct()
