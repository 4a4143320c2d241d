"""The labelled review corpus: choosing files, decoding, cleaning and corpus statistics.

The corpus arrives as a binary file listing ``(path, modified_at, n_bytes, content)``,
the columns of ``spark.read.format("binaryFile")``. A corpus file is a ``*.txt``
file directly inside a class folder (``neg`` or ``pos``) under the corpus root;
its folder is its label.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentflow.functions.messages import message_encode
from commentflow.functions.text import (
    KEPT_CLASS,
    clean_text,
    count_matches,
    n_chars,
    normalize_newlines,
    strip_text,
    words,
)
from commentflow.operators.similar_sets import similar_pairs
from commentflow.session import checkpoint_root

log = logging.getLogger(__name__)

CLASSES = ("neg", "pos")
SUFFIX = ".txt"
NOT_UTF8 = "not_utf8"


def _chosen(files: DataFrame, root: str, classes=CLASSES, suffix: str = SUFFIX) -> DataFrame:
    alts = "|".join(classes)
    pattern = r"\A\Q" + root.rstrip("/") + r"\E/(" + alts + r")/([^/]*\Q" + suffix + r"\E)\z"
    return (
        files.withColumn("label", F.regexp_extract("path", pattern, 1))
        .withColumn("file_name", F.regexp_extract("path", pattern, 2))
        .where(F.col("label") != F.lit(""))
        .withColumn("_text", F.col("content").cast("string"))
        .withColumn("_valid", F.is_valid_utf8(F.col("_text")))
    )


def scan_corpus(files: DataFrame, root: str, classes=CLASSES, suffix: str = SUFFIX) -> DataFrame:
    """One row per corpus file that is valid UTF-8: ``path, label, file_name, raw, text``.

    ``raw`` is the decoded content with CRLF and lone CR turned into LF (a
    byte-order mark stays a character); ``text`` is ``raw`` stripped.
    """
    chosen = _chosen(files, root, classes, suffix).where(F.col("_valid"))
    raw = normalize_newlines(F.col("_text"))
    return chosen.select("path", "label", "file_name", raw.alias("raw")).withColumn("text", strip_text("raw"))


def corpus_quarantine(files: DataFrame, root: str, classes=CLASSES, suffix: str = SUFFIX) -> DataFrame:
    """Corpus files set aside because their bytes are not valid UTF-8."""
    return (
        _chosen(files, root, classes, suffix)
        .where(~F.col("_valid"))
        .select("path", "label", "file_name", "n_bytes", "content", F.lit(NOT_UTF8).alias("reason"))
    )


def corpus_count(files: DataFrame, root: str, classes=CLASSES, suffix: str = SUFFIX) -> DataFrame:
    """One row: files loaded in total and per class, and files quarantined."""
    chosen = _chosen(files, root, classes, suffix)
    valid = F.col("_valid")
    return chosen.agg(
        F.count_if(valid).alias("n_files"),
        F.count_if(valid & (F.col("label") == F.lit("neg"))).alias("n_neg"),
        F.count_if(valid & (F.col("label") == F.lit("pos"))).alias("n_pos"),
        F.count_if(~valid).alias("n_quarantined"),
    )


def report_missing_classes(counts_row, classes=CLASSES) -> list[str]:
    """Log and return the classes with no file (a missing class folder is skipped)."""
    missing = [c for c in classes if not counts_row[f"n_{c}"]]
    for c in missing:
        log.warning("class folder %r is missing or empty; skipped", c)
    return missing


def publish_rows(corpus: DataFrame, keep_extra: str = "") -> DataFrame:
    """``path, label, comment, value``: the cleaned text and its message bytes."""
    comment = clean_text(F.col("text"), keep_extra)
    return corpus.select("path", "label", comment.alias("comment")).withColumn("value", message_encode("comment"))


def corpus_duplicate_texts(published: DataFrame) -> DataFrame:
    """Cleaned comments held by at least two files, with class counts and a conflict flag."""
    return (
        published.where(F.col("comment") != F.lit(""))
        .groupBy(F.col("comment").alias("cleaned"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.col("label") == F.lit("neg")).alias("n_neg"),
            F.count_if(F.col("label") == F.lit("pos")).alias("n_pos"),
        )
        .where(F.col("n_files") >= 2)
        .withColumn("conflicting", (F.col("n_neg") > 0) & (F.col("n_pos") > 0))
    )


# Classes of deleted characters, in the order a deleted character is assigned.
LOSS_CLASSES = [
    ("underscore", "_"),
    ("digit", r"\p{Nd}"),
    ("upper_accented", r"\p{Lu}"),
    ("astral", r"[\x{10000}-\x{10FFFF}]"),
    ("combining", r"\p{Mn}"),
]


def whitelist_loss_stats(corpus: DataFrame) -> DataFrame:
    """Per label: code points in and out of cleaning, and deletions by kind of character."""
    rest = F.regexp_replace(F.col("text"), KEPT_CLASS, "")
    cols = {}
    for name, pattern in LOSS_CLASSES:
        cols[name] = count_matches(rest, pattern)
        rest = F.regexp_replace(rest, pattern, "")
    cols["other"] = F.length(rest)
    per_file = corpus.select(
        "label",
        n_chars("text").alias("chars_in"),
        n_chars(clean_text(F.col("text"))).alias("chars_out"),
        *[c.alias(n) for n, c in cols.items()],
    )
    sums = [F.sum(F.col(n)).cast("bigint").alias(n) for n in ["chars_in", "chars_out", *cols]]
    return per_file.groupBy("label").agg(F.count(F.lit(1)).alias("n_files"), *sums)


def comment_length_stats(published: DataFrame) -> DataFrame:
    length = n_chars("comment")
    return published.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(length == 0).alias("n_empty"),
        F.min(length).alias("min_len"),
        F.max(length).alias("max_len"),
        F.avg(length).alias("mean_len"),
    )


def comment_length_quantiles(published: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile comment length per label (rank error 1/accuracy)."""
    q = F.percentile_approx(n_chars("comment"), [0.5, 0.9, 0.99], accuracy)
    return published.groupBy("label").agg(q.alias("_q")).select(
        "label",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_words_by_label(published: DataFrame, k: int = 20, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent lower-cased words per label; ties by word in code-point order.

    Two-stage top-k: the top ``k`` of each hash bucket of words first, then the
    top ``k`` of those candidates, so no task ranks a whole label's vocabulary.
    """
    counts = (
        published.select("label", F.explode(words(F.lower(F.col("comment")))).alias("word"))
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("n").desc(), F.col("word").asc()]
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets))
    local = Window.partitionBy("label", "_b").orderBy(*order)
    cand = counts.withColumn("_b", bucket).withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("label").orderBy(*order)
    return (
        cand.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "word", "n")
    )


def shingles(words_col) -> F.Column:
    """Sorted distinct shingles of a word array: runs of three consecutive words, or the word set of a shorter text.

    Trigrams come from zipping the array with itself shifted by one and two,
    so the per-element lambda never refers back to the whole array (which
    would re-evaluate it once per shingle).
    """
    w = words_col
    n = F.size(w)
    zipped = F.arrays_zip(w.alias("w1"), F.slice(w, 2, n).alias("w2"), F.slice(w, 3, n).alias("w3"))
    tri = F.transform(
        F.filter(zipped, lambda z: z["w3"].isNotNull()),
        lambda z: F.concat_ws(" ", z["w1"], z["w2"], z["w3"]),
    )
    return F.array_sort(F.array_distinct(F.when(n < 3, w).otherwise(tri)))


def near_duplicate_comments(published: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Pairs of files whose comments' shingle sets have Jaccard similarity >= ``min_jaccard``.

    Identical shingle sets are collapsed first, so exact copies never enter the
    search. All similar pairs of distinct sets are found, and expanded to the
    files that hold them.
    """
    docs = (
        published.where(F.col("comment") != F.lit(""))
        .select("path", words(F.lower(F.col("comment"))).alias("_w"))
        .select("path", shingles(F.col("_w")).alias("items"))
        .where(F.size("items") > 0)
        .withColumn("set_id", F.sha2(F.concat_ws("\n", "items"), 256))
    )
    checkpoint_root(published.sparkSession)
    docs = docs.checkpoint()
    set_pairs = similar_pairs(docs.select("set_id", "items").dropDuplicates(["set_id"]), min_jaccard)
    files = lambda set_id, path: docs.select(F.col("set_id").alias(set_id), F.col("path").alias(path))
    across = set_pairs.join(files("a", "pa"), "a").join(files("b", "pb"), "b").select("pa", "pb", "jaccard")
    same = files("a", "pa").join(files("a", "pb"), "a").where(F.col("pa") < F.col("pb")).select("pa", "pb", F.lit(1.0).alias("jaccard"))
    return across.unionByName(same).select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "jaccard"
    )
