"""Quality rules as a short-circuit cascade.

Every rule is a condition under which a document is rejected. A bounded sample
tells how many documents each rule rejects and how long it takes; rules then
run in the order of rejections per second, and a document meets no rule after
the first that rejects it. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import SPACES, shingle_hashes, space_words
from commentflow.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5  # words in a window that counts as repeated when found again


@dataclass(frozen=True)
class Rule:
    """A named rejection condition (SQL) over ``text`` and the columns of ``measure_text``."""

    name: str
    condition: str


#: The default rules. Shares are of words or of letters; each needs enough of them to mean something.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "n_symbols > 0.3 * n_words"),
    Rule("duplicate_lines", "n_dup_lines >= 3 AND n_dup_lines > 0.3 * regexp_count(text, '[^\\\\n]+')"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("shouting", "regexp_count(text, '\\\\p{Lu}') > 0.5 * word_chars"),
    Rule("few_letters", "length(regexp_replace(text, '[\\\\p{L}\\\\s]+', '')) > 0.6 * word_chars"),
    Rule("exclamations", "regexp_count(text, '!') > 0.5 * n_words"),
)
BASE_RULES = ("too_few_words", "repeated_passages")


def _places(windows: Column) -> Column:
    """Window hashes with their positions, sorted by hash; null where no hash occurs twice."""
    n = F.size(windows)
    placed = F.arrays_zip(windows.alias("h"), F.sequence(F.lit(0), n - 1).alias("i"))
    return F.when(F.size(F.array_distinct(windows)) < n, F.sort_array(placed))


def _n_repeat_words(placed: Column) -> Column:
    """Words covered by windows that occur twice or more.

    Equal windows are neighbours in ``placed``; the positions that have an
    equal neighbour, in order, each add what they cover up to the next one.
    """
    none = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("i")))
    near = F.arrays_zip(placed.alias("a"), F.concat(none, placed).alias("b"), F.slice(placed, F.lit(2), F.size(placed)).alias("c"))
    again = F.filter(near, lambda z: (z["a"]["h"] == z["b"]["h"]) | (z["a"]["h"] == z["c"]["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda z: z["a"]["i"])),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(REPEAT_WINDOW))).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )
    return F.coalesce(covered, F.lit(0).cast("bigint"))


def measure_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Null texts measure 0 everywhere. All measures stay within the row: texts
    are neither exploded nor shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("_lines", lines)
        .withColumn("_w", space_words(F.col("text")))
        .withColumn("_h", F.transform("_w", lambda w: F.xxhash64(w)))
        .withColumn("_win", shingle_hashes(F.col("_h"), REPEAT_WINDOW))
        .withColumn("_placed", _places(F.col("_win")))
        .select(
            "doc_id",
            "text",
            F.size("_h").cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", "_w")).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            _n_repeat_words(F.col("_placed")).alias("n_repeat_words"),
        )
    )


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """Rules by rejections per second on a sample of about ``sample_rows`` documents, best first.

    A rule's cost is the time of one pass over the sample less that of an
    empty pass. Ties and an empty sample keep the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = measure_text(docs.sample(fraction=min(1.0, sample_rows / total), seed=7)).persist()
    sample.count()

    def run(condition: str) -> tuple[int, float]:
        began = time.perf_counter()
        n = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return n, time.perf_counter() - began

    run("n_words < 0")  # the first pass also compiles
    empty = run("n_words < 0")[1]
    worth = []
    for rule in rules:
        rejected, seconds = run(rule.condition)
        worth.append(rejected / max(seconds - empty, 1e-3))
    sample.unpersist()
    return [rule for _, rule in sorted(zip(worth, rules), key=lambda x: -x[0])]


def quality_cascade(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> DataFrame:
    """One row per document: its measures, ``failed_rule`` and ``kept``.

    ``failed_rule`` is the first rule of the ordered cascade that rejects the
    document, null when none does; ``kept`` is true exactly then. Which of
    several rejecting rules is named depends on the measured order. Documents
    without text fail. An empty table gives no rows; repeated rows are judged
    each for itself, and extra columns are ignored.
    """
    measured = measure_text(docs)
    chain = None
    for rule in order_rules(docs, rules, sample_rows):
        reject = F.expr(rule.condition)
        chain = F.when(reject, F.lit(rule.name)) if chain is None else chain.when(reject, F.lit(rule.name))
    failed = F.lit(None).cast("string") if chain is None else chain.otherwise(F.lit(None).cast("string"))
    return measured.withColumn("failed_rule", failed).withColumn("kept", F.col("failed_rule").isNull())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the figures behind each verdict."""
    base = " OR ".join(f"({r.condition})" for r in RULES if r.name in BASE_RULES)
    return quality_cascade(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(base).alias("base_failed"), "kept", "failed_rule",
    )
