"""Analytics over scored intake records.

Inputs are narrow scored rows (see ``operators.scoring.score_messages_narrow``):
one row per distinct record with its key, time, source and scores. Group-bys
use map-side partial aggregation, so a source that sends a large share of all
records adds no skew: each task sends one partial row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.functions.scoring import DEFAULT_THRESHOLD
from commentflow.functions.text import KEPT_CLASS, clean_text, strip_text
from commentflow.sources.tables import RECORD_KEY

SECONDS_PER_DAY = 86400


def source_of(msg_key="msg_key"):
    """Producing source: the record key decoded as UTF-8 (null for keyless records)."""
    return F.col(msg_key).cast("string")


def _counts(scored_ok, positive):
    return [
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(scored_ok).alias("n_scored"),
        F.count_if(positive).alias("n_positive"),
    ]


def sentiment_by_source(scored: DataFrame) -> DataFrame:
    """Per source: records, scored, positive, share positive among scored, mean p1 of scored."""
    ok = F.col("error").isNull()
    return (
        scored.groupBy(source_of().alias("source"))
        .agg(*_counts(ok, F.col("prediction") == 1), F.avg(F.when(ok, F.col("p1"))).alias("mean_p1"))
        .withColumn("positive_share", F.when(F.col("n_scored") > 0, F.col("n_positive") / F.col("n_scored")))
        .select("source", "n_records", "n_scored", "n_positive", "positive_share", "mean_p1")
    )


def sentiment_hourly(scored: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records, errors, positives and the positive share of scored rows."""
    return (
        scored.groupBy("topic", F.date_trunc("hour", F.col("msg_time")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("error").isNotNull()).alias("n_errors"),
            F.count_if(F.col("prediction") == 1).alias("n_positive"),
        )
        .withColumn(
            "positive_share",
            F.when(
                F.col("n_records") - F.col("n_errors") > 0,
                F.col("n_positive") / (F.col("n_records") - F.col("n_errors")),
            ),
        )
    )


def rolling_sentiment_by_source(scored: DataFrame, days: int = 7) -> DataFrame:
    """Per source and active UTC day: scored and positive records over the ``days`` days ending that day.

    Records are reduced to one row per (source, day) first; the range window
    then runs over days, never over records.
    """
    daily = scored.groupBy(source_of().alias("source"), F.to_date(F.col("msg_time")).alias("day")).agg(
        F.count_if(F.col("error").isNull()).alias("_scored"),
        F.count_if(F.col("prediction") == 1).alias("_positive"),
    )
    w = Window.partitionBy("source").orderBy(F.unix_date(F.col("day"))).rangeBetween(-(days - 1), 0)
    return daily.select(
        "source",
        "day",
        F.sum("_scored").over(w).cast("bigint").alias("scored_7d"),
        F.sum("_positive").over(w).cast("bigint").alias("positive_7d"),
    ).withColumn("share_7d", F.when(F.col("scored_7d") > 0, F.col("positive_7d") / F.col("scored_7d")))


def payload_error_counts(extracted: DataFrame) -> DataFrame:
    """Per UTC day and reason ('ok' when scorable): records, and plain-text records among 'ok'."""
    reason = F.coalesce(F.col("error"), F.lit("ok"))
    return extracted.groupBy(F.to_date(F.col("msg_time")).alias("day"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("error").isNull() & ~F.col("is_json")).alias("plain_text"),
    )


def heavy_hitter_comments(extracted: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most sent comment texts, with the number of distinct non-null sources.

    The final ordering is a top-k (per-partition top-k, then a merge).
    """
    per_text = extracted.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col("msg_key")).alias("n_sources"),
    )
    top = per_text.orderBy(F.col("n").desc(), F.col("text").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "text", "n", "n_sources")


def normalized_comment(text_col="text"):
    return clean_text(strip_text(F.col(text_col)))


def cleaned_comments(extracted: DataFrame) -> DataFrame:
    """Records (``RECORD_KEY``, ``msg_time``) with their cleaned comment ``norm``, without those that clean to nothing."""
    # The same test as norm != '', but it stops at the first kept character and cleans no text twice.
    some = strip_text(F.col("text")).rlike(KEPT_CLASS)
    return extracted.where(some).select(*RECORD_KEY, "msg_time", normalized_comment().alias("norm"))


def first_seen_comments(cleaned: DataFrame) -> DataFrame:
    """Per distinct ``norm`` of distinct records: first time and record seen, and how many records carry it."""
    first = F.min(F.struct("msg_time", "topic", "partition_id", "msg_offset"))
    return (
        cleaned.groupBy("norm")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("n_records"))
        .select(
            "norm",
            F.col("_f.msg_time").alias("first_time"),
            F.col("_f.topic").alias("topic"),
            F.col("_f.partition_id").alias("partition_id"),
            F.col("_f.msg_offset").alias("msg_offset"),
            "n_records",
        )
    )


def approx_distinct_comments(extracted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and UTC day: HyperLogLog++ estimate of distinct comment texts."""
    return (
        extracted.where(F.col("text").isNotNull())
        .groupBy(source_of().alias("source"), F.to_date(F.col("msg_time")).alias("day"))
        .agg(F.approx_count_distinct("text", rsd).alias("n_distinct_est"))
    )


def approx_top_sources(records: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """The ``k`` busiest sources by approximate record count, in one pass with bounded memory.

    The sketch behind ``approx_top_k`` keeps ``capacity`` counters at most.
    """
    sources = records.where(F.col("msg_key").isNotNull()).select(source_of().alias("source"))
    top = sources.agg(F.expr(f"approx_top_k(source, {k}, {capacity})").alias("top")).select(F.posexplode("top").alias("at", "item"))
    return top.select((F.col("at") + 1).alias("rank"), F.col("item.item").alias("source"), F.col("item.count").alias("n_est"))


def hash_sample(rate: float, seed: int = 17):
    """Deterministic Bernoulli sample of records: every copy of a record gets the same decision."""
    scale = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORD_KEY]), F.lit(scale)) < F.lit(int(rate * scale))


def sampled_sentiment_share(scored_sample: DataFrame) -> DataFrame:
    """Per UTC day: sampled scored records and the share labelled positive."""
    return (
        scored_sample.where(F.col("text").isNotNull())
        .groupBy(F.to_date(F.col("msg_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_sampled"), F.avg((F.col("prediction") == 1).cast("double")).alias("share_est"))
    )


def borderline_comments(scored: DataFrame, k: int = 100, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The ``k`` scored records whose p1 is closest to the threshold (a top-k)."""
    dist = F.abs(F.col("p1") - F.lit(threshold))
    order = [F.col("_d").asc(), *[F.col(c).asc() for c in RECORD_KEY]]
    top = scored.where(F.col("error").isNull()).withColumn("_d", dist).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *RECORD_KEY, "text", "p1")


def corpus_replay_matches(published: DataFrame, extracted: DataFrame) -> DataFrame:
    """Corpus files whose published comment equals the text of some records.

    Records are first reduced to one row per text (count, first time), with
    map-side combining, so a text sent very often is one row in the join.
    """
    per_text = extracted.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("msg_time").alias("first_time")
    )
    files = published.where(F.col("comment") != F.lit("")).select("path", "label", F.col("comment").alias("text"))
    return files.join(per_text, "text").select("path", "label", "n_messages", "first_time")
