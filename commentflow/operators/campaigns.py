"""Forum comments that were planted in several threads, and what threads think without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.text import words
from commentflow.operators.components import connected_components
from commentflow.operators.similar_sets import similar_pairs

MIN_WORDS = 5
MIN_SHARED = 0.8
MIN_THREADS = 2


def repost_campaigns(comments: DataFrame, min_words: int = MIN_WORDS, min_shared: float = MIN_SHARED) -> DataFrame:
    """Groups of nearly equal comments that span several threads, from ``comments (url, pos, comment)``.

    Two comments are linked when they share ``min_shared`` of all distinct
    words found in either; links through other comments count too. Comments of
    fewer than ``min_words`` distinct words are left out, as short phrases
    repeat by chance. A thread is the part of ``url`` before its page number.
    One row per comment of a campaign, which its first ``(url, pos)`` names.
    """
    texts = comments.select("url", "pos", "comment", F.array_sort(F.array_distinct(words(F.lower(F.col("comment"))))).alias("items"))
    texts = texts.where(F.size("items") >= min_words).withColumn("set_id", F.sha2(F.concat_ws(" ", "items"), 256))
    links = similar_pairs(texts.select("set_id", "items").dropDuplicates(["set_id"]), min_shared)
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    grouped = texts.drop("items").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = grouped.groupBy("root").agg(
        F.min(F.struct("url", "pos")).alias("first"),
        F.count(F.lit(1)).alias("n_comments"),
        F.count_distinct(F.regexp_extract("url", r"(?s)\A(.*)/page-", 1)).alias("n_threads"),
    )
    return grouped.join(groups.where(F.col("n_threads") >= MIN_THREADS), "root").select(
        "url", "pos", "comment", F.col("first.url").alias("first_url"), F.col("first.pos").alias("first_pos"), "n_comments", "n_threads"
    )


def thread_opinion(threads: DataFrame, scored: DataFrame) -> DataFrame:
    """What each thread thinks, over all its comments and over those that weren't planted.

    ``scored`` has ``thread_id, prediction, p1, error, planted`` per comment;
    comments with an error count nowhere. Threads without comments have zero
    counts and no shares.
    """
    own = ~F.col("planted")
    positive = (F.col("prediction") == 1).cast("double")
    per_thread = scored.where(F.col("error").isNull()).groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count_if("planted").alias("n_planted"),
        F.avg(positive).alias("positive_share"),
        F.avg("p1").alias("mean_p1"),
        F.avg(F.when(own, positive)).alias("own_positive_share"),
        F.avg(F.when(own, F.col("p1"))).alias("own_mean_p1"),
    )
    return threads.select("thread_id").join(per_thread, "thread_id", "left").fillna(0, ["n_comments", "n_planted"])
