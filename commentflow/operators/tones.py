"""Vietnamese marks for comments that were typed without them.

For each bare word the corpus tells which marked forms it may stand for, and
how often each follows the word before. The forms of a whole comment are chosen
together, so that the product of their weights is greatest.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions.text import VIETNAMESE_LOWER, words
from commentflow.session import ship_package

PLAIN = "".join("d" if c == "đ" else unicodedata.normalize("NFD", c)[0] for c in VIETNAMESE_LOWER)


def bare_words(text: Column | str) -> Column:
    """The lower-cased words of a text without marks."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    return words(F.translate(lower, VIETNAMESE_LOWER, PLAIN))


def _with_previous(w: Column) -> Column:
    """``previous, word`` for each word of an array; the first one has no previous word."""
    return F.zip_with(F.concat(F.array(F.lit(None).cast("string")), w), w, lambda a, b: F.struct(a.alias("previous"), b.alias("word")))


def learn_tones(comments: DataFrame, folder: str) -> None:
    """Count words and word pairs of marked ``comments (comment)`` and save what restoring needs in ``folder``."""
    plain = lambda c: F.translate(c, VIETNAMESE_LOWER, PLAIN)
    found = comments.select(F.explode(_with_previous(words(F.lower(F.col("comment"))))).alias("w")).select("w.*").where("word is not null")
    pairs = found.groupBy("previous", "word").agg(F.count(F.lit(1)).alias("n"))
    pairs.write.parquet(f"{folder}/pairs")
    pairs = comments.sparkSession.read.parquet(f"{folder}/pairs")
    total = pairs.agg(F.sum("n")).first()[0] or 1
    followed = pairs.where("previous is not null").groupBy(F.col("previous").alias("word")).agg(F.sum("n").alias("n_next"))
    counts = pairs.groupBy("word").agg(F.sum("n").alias("n")).join(followed, "word", "left")
    form = F.struct("word", (F.col("n") / total).alias("share"), F.coalesce("n_next", F.lit(0)).alias("n_next"))
    counts.groupBy(plain(F.col("word")).alias("bare")).agg(F.sort_array(F.collect_list(form)).alias("forms")).write.parquet(f"{folder}/forms")
    known = pairs.where("previous is not null").groupBy(plain(F.col("previous")).alias("bare_previous"), plain(F.col("word")).alias("bare"))
    known.agg(F.collect_list(F.struct("previous", "word", "n")).alias("seen")).write.parquet(f"{folder}/seen")


def best_forms(places: list[dict]) -> tuple[list[str], float]:
    """The forms with the greatest product of weights for one text, and the logarithm of that.

    Each place has its ``bare`` word, the ``forms`` it may take (none if it is
    unknown), and the pairs ``seen`` of these with forms of the word before.
    """
    chosen: list[dict] = []  # for each place, the form before each form
    scores: dict[str, tuple[float, int]] = {}  # of the forms of the last place
    for place in places:
        forms = place["forms"]
        if not forms:
            base = max((s for s, _ in scores.values()), default=0.0)
            last = max(scores, key=lambda w: scores[w][0], default=None)
            chosen.append({place["bare"]: last})
            scores = {place["bare"]: (base, -1)}  # the next word counts as a first word
            continue
        start = max(scores, key=lambda w: scores[w][0] - math.log(scores[w][1] + 1) if scores[w][1] >= 0 else scores[w][0], default=None)
        first = start is None or scores[start][1] < 0
        base = 0.0 if start is None else scores[start][0] - (0.0 if first else math.log(scores[start][1] + 1))
        best = {f["word"]: (base + math.log(f["share"]), start) for f in forms}
        if not first:
            shares = {f["word"]: f["share"] for f in forms}
            for pair in place["seen"] or ():
                before, word = pair["previous"], pair["word"]
                weight = scores[before][0] + math.log((pair["n"] + shares[word]) / (scores[before][1] + 1))
                best[word] = max(best[word], (weight, before), key=lambda x: x[0])
        chosen.append({w: before for w, (_, before) in best.items()})
        scores = {f["word"]: (best[f["word"]][0], f["n_next"]) for f in forms}
    word = max(scores, key=lambda w: scores[w][0], default=None)
    total, out = scores[word][0] if scores else 0.0, []
    for before in reversed(chosen):
        out.append(word)
        word = before[word]
    return out[::-1], total


def restore_tones(spark: SparkSession, texts: DataFrame, folder: str, key: str) -> DataFrame:
    """``key, restored, log_weight`` for each of ``texts (key, comment)``, by what ``learn_tones`` saved in ``folder``.

    Marks that a comment has are taken off first. A form w behind v weighs how
    often that pair, plus how often w on the whole, came after v; a first word
    weighs its share of all words. Unknown words stay bare, without weight, and
    the word behind one counts as a first word. ``key`` is unique; texts without words come out empty.
    """
    ship_package(spark)
    places = texts.select(key, F.posexplode_outer(_with_previous(bare_words("comment"))).alias("at", "w")).select(
        key, "at", F.col("w.previous").alias("bare_previous"), F.col("w.word").alias("bare")
    ).where("bare is not null or at is null or at = 0")
    forms, seen = (spark.read.parquet(f"{folder}/{name}") for name in ("forms", "seen"))
    place = F.struct("at", "bare", "forms", "seen")
    found = places.join(forms, "bare", "left").join(seen, ["bare_previous", "bare"], "left").groupBy(key).agg(F.collect_list(place).alias("places"))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows = [sorted((p for p in row if p["bare"] is not None), key=lambda p: p["at"]) for row in part.column(1).to_pylist()]
                chosen = [best_forms(row) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([" ".join(w) for w, _ in chosen], pa.string()), pa.array([x for _, x in chosen], pa.float64())],
                    [key, "restored", "log_weight"],
                )

    kind = texts.schema[key].dataType.simpleString()
    return found.mapInArrow(restore, f"{key} {kind}, restored string, log_weight double")


def right_by_frequency(spark: SparkSession, texts: DataFrame, folder: str) -> int:
    """How many words of marked ``texts (comment)`` are the most frequent form of their bare word."""
    best = F.array_max(F.transform("forms", lambda f: F.struct(f["share"].alias("share"), f["word"].alias("word"))))["word"]
    frequent = spark.read.parquet(f"{folder}/forms").select(best.alias("word"))
    found = texts.select(F.explode(words(F.lower(F.col("comment")))).alias("word"))
    return found.join(frequent, "word").count()
