"""Benchmark decontamination as a prefix-filtered containment join.

A document is contaminated where it holds ``window_words`` consecutive words of
a benchmark item (all words of a shorter item). Windows are sets of short word
shingles. A document can only hold a window if it holds the window's rarest
shingle, so only that one is joined to the corpus; what survives the length and
position bounds is then verified shingle by shingle over the whole item.

Only built-in functions run here. Words and shingles are compared by 64-bit
hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import ascii_lower, broadcast_if_small, shingle_hashes, text_key
from commentflow.session import checkpoint_root
from commentflow.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_ROWS = 500_000  # larger benchmarks are joined by shuffling
# ASCII characters that are neither letters nor digits separate words.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text; null has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != F.lit(""))
    return F.transform(words, lambda w: F.xxhash64(ascii_lower(w)))


def _item_shingles(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """``item, item_id, n, size, at, h``: each item's shingles with their places; shorter items are one shingle."""
    items = (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
        .distinct()
        .select("item_id", F.xxhash64("item_id", "text").alias("item"), word_hashes(F.col("text")).alias("w"))
        .withColumn("n", F.size("w"))
        .where(F.col("n") > 0)
    )
    runs = None
    for k in range(shingle_words, 0, -1):
        runs = F.when(F.col("n") >= k, shingle_hashes(F.col("w"), k)) if runs is None else runs.when(F.col("n") >= k, shingle_hashes(F.col("w"), k))
    return items.select(
        "item", "item_id",
        F.least("n", F.lit(window_words)).alias("n"),
        F.least("n", F.lit(shingle_words)).alias("size"),
        F.posexplode(runs).alias("at", "h"),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``key, item_id, n, starts``: the word positions at which windows of an item begin in a text.

    ``key`` is the fingerprint of the text (``text_key``), so copies are
    searched for once the shingles are matched. An empty benchmark gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    shingles = _item_shingles(benchmark, window_words, shingle_words).checkpoint()
    sizes = [r["size"] for r in shingles.select("size").distinct().collect()]  # at most shingle_words values

    # Every place in the corpus that holds some shingle of the benchmark.
    hashed = docs.select(text_key(F.col("text")).alias("key"), word_hashes(F.col("text")).alias("w"))
    wanted = broadcast_if_small(shingles.select("size", "h").distinct(), broadcast_rows)
    found = None
    for k in sorted(sizes):
        placed = hashed.select("key", F.size("w").alias("n_doc"), F.posexplode(shingle_hashes(F.col("w"), k)).alias("pos", "h"))
        part = placed.join(wanted.where(F.col("size") == k), "h", "left_semi").withColumn("size", F.lit(k))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.select(text_key(F.col("text")).alias("key"), *[F.lit(0).alias(c) for c in ("n_doc", "pos", "size")], F.lit(0).cast("bigint").alias("h")).where(F.lit(False))
    found = found.distinct().checkpoint()

    # The rarest shingle of each window is its prefix.
    often = found.groupBy("size", "h").agg(F.count(F.lit(1)).alias("often"))
    ranked = shingles.join(often, ["size", "h"], "left").withColumn("often", F.coalesce("often", F.lit(0)))
    inside = F.explode(F.sequence(F.greatest(F.col("at") - (F.col("n") - F.col("size")), F.lit(0)), F.col("at")))
    last = shingles.groupBy("item").agg(F.max("at").alias("last"))
    prefix = (
        ranked.select("item", "n", "size", "at", "h", "often", inside.alias("window"))
        .join(last, "item")
        .where(F.col("window") + F.col("n") - F.col("size") <= F.col("last"))
        .groupBy("item", "window", "n", "size")
        .agg(F.min(F.struct("often", "at", "h")).alias("rare"))
        .where(F.col("rare.often") > 0)
        .select("item", "n", "size", F.col("rare.at").alias("at"), F.col("rare.h").alias("h"))
        .distinct()
    )
    shift = (F.col("pos") - F.col("at")).alias("shift")
    candidates = (
        found.join(broadcast_if_small(prefix, broadcast_rows), ["size", "h"])
        .where(F.col("n_doc") >= F.col("n"))
        .select("key", "item", shift)
        .distinct()
    )

    # A window is held where all its shingles follow each other in the text as in the item.
    items = broadcast_if_small(shingles.select("item", "item_id", "n", "size", "at", "h"), broadcast_rows)
    runs = (
        candidates.join(items, "item")
        .withColumn("pos", F.col("shift") + F.col("at"))
        .join(found, ["key", "size", "h", "pos"], "left_semi")
        .groupBy("key", "item", "item_id", "n", "size", "shift")
        .agg(F.sort_array(F.collect_set("at")).alias("ats"))
    )
    more = F.col("n") - F.col("size")  # shingles of a window after its first
    ends = F.arrays_zip(F.col("ats").alias("a"), F.slice("ats", more + 1, F.size("ats")).alias("b"))
    return (
        runs.withColumn("more", more)
        .withColumn("ends", ends)
        .select("key", "item_id", "n", F.expr("transform(filter(ends, z -> z.b = z.a + more), z -> z.a + shift)").alias("starts"))
        .where(F.size("starts") > 0)
    )


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window, ``item_ids``
    lists the items found, sorted as text. Null texts have no words and no hit.
    Results depend on the text alone: repeated rows and repeated or null ids
    get the same figures as their text anywhere else. Benchmark rows without
    an id count as one item named by the empty string.
    """
    hits = (
        find_overlaps(docs, benchmark, **options)
        .withColumn("words", F.expr("flatten(transform(starts, s -> sequence(s, s + n - 1)))"))
        .groupBy("key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("bigint").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .checkpoint()  # small; a table of its own lets the join below split texts with very many copies
    )
    rows = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
    )
    return rows.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a window of some benchmark item; null texts stay."""
    found = find_overlaps(docs, benchmark, **options).select("key").distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), text_key(F.coalesce("text", F.lit(""))).alias("key"))
    return rows.join(broadcast_if_small(found, BROADCAST_ROWS), "key", "left_anti").select("doc.*")
