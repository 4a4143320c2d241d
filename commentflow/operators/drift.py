"""How far the words of incoming comments have moved from those of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.text import words


def word_drift(intake: DataFrame, corpus: DataFrame) -> DataFrame:
    """``day, n_words, unseen_share, divergence`` for each day of ``intake (day, comment)`` that has words.

    ``unseen_share`` is the share of words that no comment of ``corpus
    (comment)`` holds. ``divergence`` is the Jensen-Shannon divergence to base
    2 between the word frequencies of the day and of the corpus, null if the
    corpus has no words. Words are lower-cased; every occurrence counts.

    A corpus word that is absent on a day adds half its frequency, so these
    words are summed up as what the day's own words leave over, and only words
    that occur on a day are joined.
    """
    known = corpus.select(F.explode(words(F.lower(F.col("comment")))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_corpus"))
    total = corpus.agg(F.sum(F.size(words("comment")))).first()[0] or 0
    daily = intake.select("day", F.explode(words(F.lower(F.col("comment")))).alias("word")).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = daily.groupBy("day").agg(F.sum("n").alias("n_words"))

    p, q = F.col("n") / F.col("n_words"), F.coalesce("n_corpus", F.lit(0)) / F.lit(max(total, 1))
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    divergence = (F.sum(part(p) + part(q)) + 1 - F.sum(q)) / 2
    return (
        daily.join(known, "word", "left").join(sizes, "day").groupBy("day", "n_words")
        .agg(
            (F.sum(F.when(F.col("n_corpus").isNull(), F.col("n")).otherwise(0)) / F.col("n_words")).alias("unseen_share"),
            (F.least(F.greatest(divergence, F.lit(0.0)), F.lit(1.0)) if total else F.lit(None).cast("double")).alias("divergence"),
        )
    )
