"""Record-level checks of the stored topic: replays, producer retries, late records, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.sources.tables import RECORD_KEY

TOPIC_COLUMNS = RECORD_KEY + ["msg_time", "time_type", "msg_key", "msg_value"]


def dedup_replayed_messages(messages: DataFrame) -> DataFrame:
    """One row per record with ``n_copies``, the number of stored rows of it.

    Stored copies are equal rows, so grouping by every column is a hash
    aggregate (partial counts map-side) that keeps the record's columns.
    """
    return messages.groupBy(*TOPIC_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets held, their range, and offsets missing inside it."""
    offsets = messages.select(*RECORD_KEY).distinct()
    return (
        offsets.groupBy("topic", "partition_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
        .withColumn(
            "n_missing",
            F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("n_records"),
        )
    )


def with_prior(records: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """What was stored before each of distinct ``records`` (``RECORD_KEY``, ``msg_time``) in its topic partition.

    Adds ``n_prior``, the number of records at smaller offsets, and
    ``prior_max``, their largest ``msg_time``. A topic partition can be very
    large, so instead of one running window per partition the offsets are cut
    into chunks of ``chunk_size``: one row per chunk gives what lies before it,
    and a running window inside each chunk adds the rest. No task holds more
    than one chunk of records.
    """
    part = ["topic", "partition_id"]
    d = records.withColumn("_chunk", F.floor(F.col("msg_offset") / F.lit(chunk_size)))
    chunks = d.groupBy(*part, "_chunk").agg(F.max("msg_time").alias("_max"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunks.select(*part, "_chunk", F.max("_max").over(before).alias("_before"), F.sum("_n").over(before).alias("_n_before"))
    within = Window.partitionBy(*part, "_chunk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max("msg_time").over(within)).withColumn("_n_within", F.count(F.lit(1)).over(within))
    return (
        d.join(prior, [*part, "_chunk"])
        .withColumn("prior_max", F.greatest("_within", "_before"))
        .withColumn("n_prior", F.col("_n_within") + F.coalesce("_n_before", F.lit(0)))
        .select(*records.columns, "prior_max", "n_prior")
    )


def late_messages(messages: DataFrame, max_lateness_seconds: float = 3600.0, chunk_size: int = 1 << 16) -> DataFrame:
    """Records created more than ``max_lateness_seconds`` before an earlier-stored record.

    ``prior_max`` is the largest ``msg_time`` at a smaller offset of the same partition.
    """
    d = with_prior(messages.select(*RECORD_KEY, "msg_time").distinct(), chunk_size)
    lateness_us = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("msg_time"))
    return (
        d.where(F.col("prior_max").isNotNull() & (lateness_us > F.lit(int(max_lateness_seconds * 1_000_000))))
        .select(*RECORD_KEY, "msg_time", "prior_max", (lateness_us / F.lit(1e6)).alias("lateness_s"))
    )


def producer_retry_dedup(messages: DataFrame, window_seconds: float = 60.0) -> DataFrame:
    """Records that are not producer retries.

    In the order ``(msg_time, partition_id, msg_offset)``, a record is a retry
    when an earlier record of the same topic, key (null equals null) and
    byte-equal value has a ``msg_time`` at most ``window_seconds`` before it.
    Null values are never retries.

    Only the previous record of the same group matters, and with time cut into
    buckets of ``window_seconds`` every record but the first of its bucket is a
    retry. The first one is a retry exactly when the previous bucket's latest
    time is within the window. So the job is two aggregations and a join of
    bucket summaries: no window over a group, however hot a key or value is.
    Values are compared by their SHA-256 digest, which keeps payloads out of
    the shuffles.
    """
    width_us = int(window_seconds * 1_000_000)
    d = messages.select(
        *RECORD_KEY, "msg_time", "msg_key", F.sha2(F.col("msg_value"), 256).alias("_vh")
    ).distinct()
    never = d.where(F.col("_vh").isNull()).select(*RECORD_KEY, "msg_time")
    d = d.where(F.col("_vh").isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_micros(F.col("msg_time")) / F.lit(width_us))
    )
    group = ["topic", "msg_key", "_vh", "_bucket"]
    buckets = d.groupBy(*group).agg(
        F.min(F.struct("msg_time", "partition_id", "msg_offset")).alias("_first"),
        F.max("msg_time").alias("_last"),
    )
    prev = buckets.select(
        F.col("topic").alias("_p_topic"),
        F.col("msg_key").alias("_p_key"),
        F.col("_vh").alias("_p_vh"),
        (F.col("_bucket") + F.lit(1)).alias("_p_bucket"),
        F.col("_last").alias("_prev_last"),
    )
    cond = [
        buckets["topic"] == prev["_p_topic"],
        buckets["msg_key"].eqNullSafe(prev["_p_key"]),
        buckets["_vh"] == prev["_p_vh"],
        buckets["_bucket"] == prev["_p_bucket"],
    ]
    first_time_us = F.unix_micros(F.col("_first.msg_time"))
    kept = (
        buckets.join(prev, cond, "left")
        .where(F.col("_prev_last").isNull() | (F.unix_micros(F.col("_prev_last")) < first_time_us - F.lit(width_us)))
        .select(
            "topic",
            F.col("_first.partition_id").alias("partition_id"),
            F.col("_first.msg_offset").alias("msg_offset"),
            F.col("_first.msg_time").alias("msg_time"),
        )
    )
    return kept.unionByName(never)


# The same results in plain SQL over a ``messages`` view, used to check the operators.
OFFSET_GAPS_SQL = """
SELECT topic, partition_id, COUNT(*) AS n_records, MIN(msg_offset) AS min_offset,
       MAX(msg_offset) AS max_offset, MAX(msg_offset) - MIN(msg_offset) + 1 - COUNT(*) AS n_missing
FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM messages) AS d
GROUP BY topic, partition_id
"""

REPLAY_COUNTS_SQL = """
SELECT topic, partition_id, msg_offset, msg_time, time_type, msg_key, msg_value, COUNT(*) AS n_copies
FROM messages
GROUP BY topic, partition_id, msg_offset, msg_time, time_type, msg_key, msg_value
"""
