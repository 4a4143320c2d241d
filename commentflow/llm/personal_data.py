"""Personal data: candidate spans, scored by boosted trees, kept above a calibrated threshold.

Generators propose spans. Well-formed email addresses, IP addresses, card and
phone numbers are kept as they are. Everything else a generator proposes, such
as phone numbers without a country code and secrets, is scored by gradient
boosted trees on its format and its surroundings, and kept above the lowest
score that was precise enough on candidates that the trees hadn't seen.

The trees learn from the candidates themselves: well-formed ones, and long
tokens that a word like "password" introduces, are examples of personal data;
malformed ones and other long tokens are not. The format rules themselves
(checksums, value ranges) are no features.

Only built-in functions and Spark's own trees run here.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.llm.columns import text_key
from commentflow.session import checkpoint_root
from commentflow.sources.tables import read_table

#: What each generator matches. Repetition is possessive where what follows can't match its
#: characters, which gives the same matches in linear time.
GENERATORS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "contact": r"(?<![+0-9().-])(?<![+0-9().-]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{20,}+(?![@.])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: What a well-formed match of each kind also has to satisfy.
RULES = {
    "email": "true",
    "ip": r"match rlike '^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\\.|$)){4}$'",
    "card": "length(digits) between 12 and 19 and luhn_check(digits)",
    "phone": "length(digits) between 9 and 15",
}
CREDENTIAL = r"(?i)(?:token|key|secret|passw(?:or)?d|credential)s?[\x20]*[:=]+[\x20]*[\"']?$"
FEATURES = {
    "n_chars": "length(match)",
    "n_digits": "length(digits)",
    "digit_share": "length(digits) / length(match)",
    "n_letters": "regexp_count(match, '[A-Za-z]')",
    "n_breaks": "regexp_count(match, '[ .()-]')",
    "longest_run": "length(regexp_replace(match, '[ .()@-].*$', ''))",
    "has_plus": "int(match like '+%')",
    "has_at": "int(match like '%@%')",
    "after_space": r"int(before = '' or before rlike '\\s$')",
    "before_space": r"int(after = '' or after rlike '^[\\s,.;]')",
    "after_sign": r"int(before rlike '[=:][ ]*[\"\']?$')",
    "digits_near": "regexp_count(concat(before, after), '[0-9]')",
    "letters_near": r"regexp_count(concat(before, after), '\\p{L}')",
}
CONTEXT = 24  # characters before a span that its features see
EXAMPLES_PER_TASK = 20_000  # small sets of examples need no more tasks than this


def propose_spans(docs: DataFrame) -> DataFrame:
    """``key, kind, start, end, match, before, after``: every generator's matches in every distinct text.

    A text is split at the matches; running sums over the lengths of gaps and
    matches give the places. Texts without a digit or an at sign have none.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    per_kind = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("m"), F.split("text", p, -1).alias("g"))
        for k, p in GENERATORS.items()
    ])).alias("s")
    found = (
        texts.select(text_key(F.col("text")).alias("key"), per_kind)
        .where(F.size("s.m") > 0)
        .select("key", "s.kind", F.posexplode(F.arrays_zip(F.col("s.m").alias("m"), F.col("s.g").alias("g"), F.slice("s.g", F.lit(2), F.size("s.m")).alias("n"))).alias("i", "z"))
        .where("z.m is not null")
        .select(
            "key", "kind", "i", F.col("z.m").alias("match"),
            F.length("z.g").alias("gap"), F.right("z.g", F.lit(CONTEXT)).alias("before"), F.left("z.n", F.lit(8)).alias("after"),
        )
        .distinct()  # copies of a text have the same matches
    )
    upto = Window.partitionBy("key", "kind").orderBy("i")
    return found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(upto)).select(
        "key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after"
    )


def judge_format(spans: DataFrame) -> DataFrame:
    """``spans`` with ``digits``, the features, ``base`` (well formed) and ``example`` (1, 0 or null: what trees learn)."""
    valid = None
    for kind, rule in RULES.items():
        test = (F.col("kind") == kind) & F.coalesce(F.expr(rule), F.lit(False))
        valid = test if valid is None else valid | test
    secret = F.when(F.col("before").rlike(CREDENTIAL), 1).otherwise(0)
    return (
        spans.withColumn("digits", F.regexp_replace("match", "[^0-9]+", ""))
        .withColumn("base", valid)
        .withColumn("example", F.when(F.col("kind") == "secret", secret).when(F.col("kind") != "contact", F.col("base").cast("int")))
        .withColumns({k: F.expr(f"double({v})") for k, v in FEATURES.items()})
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def train_trees(judged: DataFrame, precision: float = 0.98, rounds: int = 8) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and the score above which candidates they haven't seen are personal data with ``precision``.

    Every example counts for both. Cut in halves by the text of the match, each
    half is scored by trees fitted on the other, and all these scores together
    give the threshold. The trees returned are fitted on all examples. None when
    a half has no two classes to tell apart, or no score is precise enough.
    """
    examples = judged.where(F.col("example").isNotNull())
    n_examples = examples.count()
    if not n_examples:
        return None
    halved = examples.withColumn("half", F.pmod(F.xxhash64("match"), F.lit(2)))
    rows = _assembler().transform(halved).select("features", "example", "half").coalesce(1 + n_examples // EXAMPLES_PER_TASK).persist()
    if rows.select("half", "example").distinct().count() < 4:
        rows.unpersist()
        return None
    trees = GBTClassifier(labelCol="example", maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1, minInstancesPerNode=5)
    first, second = [trees.fit(rows.where(F.col("half") != half)).transform(rows.where(F.col("half") == half)) for half in (0, 1)]
    bins = (
        first.unionByName(second)
        .groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("bin"))
        .agg(F.sum("example").alias("hits"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    model = trees.fit(rows)
    rows.unpersist()
    best, hits, n = None, 0, 0
    for r in sorted(bins, key=lambda r: -r["bin"]):
        hits, n = hits + r["hits"], n + r["n"]
        if hits >= precision * n:
            best = r["bin"] / 100
    return None if best is None else (model, best)


def find_personal_data(docs: DataFrame, **training) -> DataFrame:
    """``key, spans``: the personal data of each distinct text that has some, in order.

    ``key`` is the text's fingerprint (``text_key``); a span is a struct
    ``start, rank, kind, end, base`` in code points, end exclusive. Spans of
    different kinds may overlap.
    """
    checkpoint_root(docs.sparkSession)
    judged = judge_format(propose_spans(docs)).checkpoint()
    trained = train_trees(judged, **training)
    kept = judged.where("base")
    if trained:
        model, threshold = trained
        scored = model.transform(_assembler().transform(judged.where("not base")))
        kept = kept.unionByName(scored.where(vector_to_array("probability")[1] >= threshold).select(judged.columns))
    kinds = list(GENERATORS)
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int")
    span = F.struct(F.col("start").cast("int").alias("start"), rank.alias("rank"), "kind", F.col("end").cast("int").alias("end"), "base")
    return kept.groupBy("key").agg(F.sort_array(F.collect_list(span)).alias("spans")).checkpoint()


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the column ``spans`` (replaced if there is one), empty where a text has none."""
    none = F.array().cast(found.schema["spans"].dataType)
    rows = docs.drop("spans").withColumn("_key", text_key(F.col("text")))
    return rows.join(found.withColumnRenamed("key", "_key"), "_key", "left").drop("_key").withColumn("spans", F.coalesce("spans", none))


def redact(docs: DataFrame, **training) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the kind of the first. All
    columns and rows stay; ``n_chars`` follows the text if there is such a column.
    """
    joined = with_spans(docs, find_personal_data(docs, **training))
    text = F.expr(
        """aggregate(spans, struct('' as done, 0 as upto),
             (s, x) -> case when x.end <= s.upto then s
                            when x.start < s.upto then struct(s.done as done, x.end as upto)
                            else struct(concat(s.done, substring(text, s.upto + 1, x.start - s.upto), '<', x.kind, '>') as done, x.end as upto) end,
             s -> concat(s.done, substring(text, s.upto + 1)))"""
    )
    out = joined.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data. Null texts and texts without any have empty lists."""
    docs = read_table(spark, tables_dir, "documents")
    rows = with_spans(docs.select("doc_id", "text"), find_personal_data(docs)).withColumn("base", F.expr("filter(spans, s -> s.base)"))
    written = "concat_ws(',', transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    return rows.select(
        "doc_id",
        *[F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(written.format("base")), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )
