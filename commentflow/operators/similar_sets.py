"""Exact search for pairs of similar sets, by parts in which two such sets differ by one item at most."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.session import checkpoint_root

ROUNDING = 1e-9  # keeps sizes that should be whole numbers from falling to the wrong side
PIECE_MASK = (1 << 40) - 1  # pieces are short, as most of what is shuffled is pieces; the few that meet by chance are compared
FEW_PAIRS = 500_000  # up to so many, the ids of sets that met are broadcast, and the other sets aren't shuffled


def _pieces(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """``id, n, bits, own, whole, piece`` for each part of each set, and for each part without one of its items.

    Sizes are cut into classes so that similar sets lie in the same class or in
    neighbouring ones. A class fixes the number of parts, and a set is cut for
    its own class and the one below. ``bits`` has one bit flipped per item, so
    it differs in no more bits than the sets do in items.
    """
    step = 1 / min(min_jaccard, 0.99)  # the larger of two similar sets is at most so many times the smaller
    largest = f"(ceil(power({step!r}D, class + 1) - {ROUNDING}) - 1)"
    return (
        sets.select("id", F.size("items").alias("n"), F.transform("items", lambda i: F.xxhash64(i)).alias("codes"))
        .withColumn("bits", F.expr("aggregate(codes, 0L, (s, c) -> s ^ shiftleft(1L, int(shiftright(c, 32) & 63)))"))
        .withColumn("own_class", F.floor(F.log("n") / math.log(step) + ROUNDING))
        .withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("class", F.col("own_class") - F.when(F.col("own"), 0).otherwise(1))
        .withColumn("n_parts", F.expr(f"int(floor({largest} * {step - 1!r}D + {ROUNDING}) div 2 + 1)"))
        .withColumn("parts", F.expr("transform(sequence(0, n_parts - 1), p -> aggregate(filter(codes, c -> pmod(c, n_parts) = p), 0L, (s, c) -> s ^ c))"))
        .select("id", "n", "bits", "own", "class", F.expr(
            """inline(concat(
                 transform(parts, (s, p) -> struct(true as whole, p as part, s as code)),
                 transform(codes, c -> struct(false as whole, int(pmod(c, n_parts)) as part, parts[int(pmod(c, n_parts))] ^ c as code))))"""
        ))
        .select("id", "n", "bits", "own", "whole", F.xxhash64("class", "part", "code").bitwiseAND(F.lit(PIECE_MASK)).alias("piece"))
    )


def candidate_pairs(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """``a, b``: pairs of ``sets (id, items)`` that may be similar, each once; no similar pair is missing.

    Two similar sets differ in few items. Cut into half as many parts, at least
    one part is the same in both or lacks a single item in one of them. Such
    parts hold several items each, so that sets which merely share some
    frequent items rarely meet.
    """
    pieces = _pieces(sets, min_jaccard)
    a, b = pieces.where("whole").alias("a"), pieces.alias("b")
    once = (F.col("a.id") < F.col("b.id")) | (~F.col("b.whole") & (F.col("a.id") != F.col("b.id")))
    sizes = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * min_jaccard - ROUNDING
    n_differ = (F.col("a.n") + F.col("b.n")) * ((1 - min_jaccard) / (1 + min_jaccard)) + ROUNDING
    close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= n_differ
    return (
        a.join(b, (F.col("a.piece") == F.col("b.piece")) & once & (F.col("a.own") | F.col("b.own")) & sizes & close)
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def similar_pairs(sets: DataFrame, min_jaccard: float) -> DataFrame:
    """``a, b, jaccard`` for all pairs of ``sets (set_id, items)`` with that Jaccard similarity or more, each once.

    ``items`` holds distinct values; ``set_id`` is unique. Empty sets are similar to nothing.
    """
    checkpoint_root(sets.sparkSession)
    known = sets.where(F.size("items") > 0).select(F.monotonically_increasing_id().alias("id"), "set_id", "items").checkpoint()
    met = candidate_pairs(known, min_jaccard).checkpoint()
    if met.count() <= FEW_PAIRS:
        ids = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        known = known.join(F.broadcast(ids), "id", "left_semi")
    of = lambda side: known.select(F.col("id").alias(side), F.col("set_id").alias(f"_id_{side}"), F.col("items").alias(f"_{side}"))
    shared = F.size(F.array_intersect("_a", "_b"))
    jaccard = shared / (F.size("_a") + F.size("_b") - shared)
    pairs = met.join(of("a"), "a").join(of("b"), "b")
    return pairs.select(F.col("_id_a").alias("a"), F.col("_id_b").alias("b"), jaccard.alias("jaccard")).where(F.col("jaccard") >= min_jaccard)
