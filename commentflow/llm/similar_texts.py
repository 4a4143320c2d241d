"""Near-duplicate texts: a size-aware Jaccard join of word shingle sets.

Sets are light or heavy by their size. Light sets that are similar share a
subset of a fixed size, so all such subsets are enumerated and looked up. Heavy
sets would have too many; their shingles go into inverted lists instead, rarest
first and only as many as a similar set can't miss. The boundary is where the
two cost least in total.

Lists are not turned into all their pairs. Members are first compared with a
few pivots of their lists, in up to four rounds while each at least halves the
pairs; whatever is linked by then counts as one group, and only members of
different groups are still compared with each other. Of those pairs two looks
rule out what can't be similar: how many shingles follow the one where the sets
meet, and a summary of 512 parity bits, as sets that differ in d shingles differ
in at most d bits. Every other pair is decided on the whole sets. So no link
between groups is missed, while a thousand edited copies of a text need some
thousand comparisons, not a million.

Shingles, subsets and whole sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import broadcast_if_small
from commentflow.llm.hashing import GOLDEN, mix, shingle_set
from commentflow.operators.components import connected_components
from commentflow.session import ship_package, work_dir
from commentflow.sources.tables import read_table

log = logging.getLogger(__name__)

SHINGLE_WORDS = 5
PERCENT = 75  # Jaccard similarity from which two texts are linked
SKETCH_BITS = 20  # counters by which shingles are ordered from rare to frequent
SLICES = 64  # in which the counters are added up
SCAN_COST = 3.0  # of one entry of an inverted list, against one enumerated subset
LARGEST_LIGHT = 16
BROADCAST_ROWS = 1_000_000
PARITY_BITS = 512  # of the summary that shows most dissimilar sets without reading them
PIVOT_ROUNDS = 4  # at most; further rounds would only save comparisons
PAIRS_PER_ENTRY = 20  # a round shuffles each entry several times; a pair costs a look at its parity bits


def overlap(n: int, m: int, percent: int = PERCENT) -> int:
    """The fewest shared elements of two linked sets of these sizes."""
    return -(-percent * (n + m) // (100 + percent))


def subset_sizes(n: int, percent: int = PERCENT) -> set[int]:
    """The subset sizes at which a set of size ``n`` must be looked up to meet every possible partner."""
    return {overlap(n, m, percent) for m in range(-(-percent * n // 100), 100 * n // percent + 1)}


def prefix_size(n: int, percent: int = PERCENT) -> int:
    """How many of a set's first elements, in any common order, a linked set can't miss all of."""
    return n - -(-percent * n // 100) + 1


def choose_boundary(sizes: dict[int, int], percent: int = PERCENT) -> int:
    """The largest light size, by the cost of the subsets and list entries that the given set sizes need."""

    def cost(bound: int) -> float:
        light = sum(k * sum(math.comb(n, o) for o in subset_sizes(n, percent)) for n, k in sizes.items() if n <= bound)
        return light + SCAN_COST * sum(k * prefix_size(n, percent) for n, k in sizes.items() if 100 * n > percent * bound)

    return min(range(LARGEST_LIGHT + 1), key=cost)


def _set_id(s: np.ndarray) -> int:
    """A hash of a whole shingle set; 0 for the empty one."""
    return int(mix(mix(s + GOLDEN).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else 0


def _parity(s: np.ndarray) -> np.ndarray:
    """For each of a fixed number of bits, whether an odd number of the set's shingles falls on it."""
    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether sets of sizes ``na`` and ``nb`` with parities ``pa`` and ``pb`` can be similar enough.

    They meet at a shingle in places ``ia`` and ``ib``. If that is their first
    common one, all others come after it in both sets.
    """
    differ = sum((F.bit_count(F.get("pa", F.lit(i)).bitwiseXOR(F.get("pb", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    size = F.col("na") + F.col("nb")
    behind = F.least(F.col("na") - F.col("ia"), F.col("nb") - F.col("ib"))
    return (behind * (100 + percent) >= size * percent) & ((size - differ) * (100 + percent) >= size * (2 * percent))


def _read_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One pass over all texts, with two kinds of rows.

    For each document ``row, doc_id, text_hash, set_id, n, parity, packed``: the
    hash of its shingle set, the size and parity bits of that, and the text compressed. And for each task
    ``slice, counts``: how often it met shingles, in a fixed number of counters
    by the low bits of their hash.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        total, kind, bits = np.zeros(1 << SKETCH_BITS, np.int64), None, pa.list_(pa.int64())
        for batch in batches:
            kind = batch.column(1).type
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = [(t.as_py() or "").encode() for t in part.column(3)]
                sets = [shingle_set(t, shingle_words) for t in texts]
                low = np.concatenate(sets) & np.uint64((1 << SKETCH_BITS) - 1)
                total += np.bincount(low.astype(np.int64), minlength=len(total))
                found = [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_parity(s) for s in sets], bits), pa.array([pack(t) for t in texts])]
                none = [pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *found, *none], names)
        if kind is not None:
            counts = [pa.array(range(SLICES), pa.int32()), pa.array([x.astype("<u4").tobytes() for x in np.split(total, SLICES)])]
            none = [pa.nulls(SLICES, t) for t in (pa.int64(), kind, pa.int64(), pa.int64(), pa.int64(), bits, pa.binary())]
            yield pa.RecordBatch.from_arrays([*none, *counts], names)

    names = ["row", "doc_id", "text_hash", "set_id", "n", "parity", "packed", "slice", "counts"]
    types = ["bigint", docs.schema["doc_id"].dataType.simpleString(), "bigint", "bigint", "bigint", "array<bigint>", "binary", "int", "binary"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(convert, ", ".join(map(" ".join, zip(names, types))))


def _frequencies(counts: DataFrame) -> np.ndarray:
    """How frequent shingles are, by the low bits of their hash, on a logarithmic scale of one byte.

    The order only has to be the same everywhere, so shingles that share a
    counter cost time but no result.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in table["counts"])
        level = np.minimum(16 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([level.tobytes()])})

    parts = counts.groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()  # one byte per counter
    return np.frombuffer(b"".join(r["counts"] for r in sorted(parts)), np.uint8) if parts else np.zeros(1 << SKETCH_BITS, np.uint8)


def _entries(texts: DataFrame, level: np.ndarray, bound: int, shingle_words: int, percent: int) -> DataFrame:
    """``token, set_id, n, place, usual``: the subsets of light sets and the first shingles of heavy ones.

    ``place`` is a shingle's place in the common order, 0 for subsets.
    ``usual`` tells how frequent a set's shingles are on average. Of a text and
    its edited copies the text itself has the highest, as every edit adds rare ones.
    """
    sent = level.tobytes()

    def subsets(s: np.ndarray) -> np.ndarray:
        keys = []
        for size in subset_sizes(len(s), percent):
            picked = np.array(list(combinations(s, size)), np.uint64)
            keys.append(mix(mix(picked + GOLDEN).sum(axis=1) + np.uint64(size)))
        return np.concatenate(keys)

    def tokens(s: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = [subsets(s)] if len(s) <= bound else []
        places = [np.zeros(len(x), np.int32) for x in own]
        if 100 * len(s) > percent * bound:
            order = (rank[s & np.uint64(len(rank) - 1)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
            k = prefix_size(len(s), percent)
            first = np.argpartition(order, k - 1)[:k]
            own.append(s[first[np.argsort(order[first])]])
            places.append(np.arange(k, dtype=np.int32))
        return np.concatenate(own), np.concatenate(places)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, unpack = np.frombuffer(sent, np.uint8), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                sets = [shingle_set(unpack(t.as_py()), shingle_words) for t in part.column(2)]
                found, places = zip(*(tokens(s, rank) for s in sets))
                usual = np.array([1000 * rank[s & np.uint64(len(rank) - 1)].mean() for s in sets]).astype(np.int32)
                sizes = [len(t) for t in found]
                ids, n = (np.repeat(part.column(i).to_numpy(), sizes) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids), pa.array(n), pa.array(np.concatenate(places)), pa.array(np.repeat(usual, sizes))], ["token", "set_id", "n", "place", "usual"])

    return texts.select("set_id", "n", "packed").mapInArrow(convert, "token bigint, set_id bigint, n bigint, place int, usual int")


def _linked(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress

        @lru_cache(32)  # many texts are compared with the same one
        def pivot(packed: bytes) -> np.ndarray:
            return shingle_set(unpack(packed), shingle_words)

        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3)):
                s, t = shingle_set(unpack(x.as_py()), shingle_words), pivot(y.as_py())
                both = len(np.intersect1d(s, t, assume_unique=True))
                alike.append(both * (100 + percent) >= (len(s) + len(t)) * percent)
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    left, right = (texts.select(F.col("set_id").alias(x), F.col("packed").alias(f"text_{x}")) for x in "ab")
    left = left.join(broadcast_if_small(pairs, BROADCAST_ROWS), "a")
    right = right.join(broadcast_if_small(pairs.select("b").distinct(), BROADCAST_ROWS), "b", "left_semi")
    return left.join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def group_similar(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, text_hash``.

    Two texts are linked when the sets of their lower-cased five-word shingles
    are at least 75 % alike (Jaccard). ``component_id`` is the smallest
    ``doc_id`` reached over links. Null texts and texts without words are
    linked with nothing, and repeated rows with each other. A document without
    an id takes its group's smallest id, null if all lack one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "similar-texts")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.parquet(f"{folder}/{name}")

    read = stored(_read_texts(docs, shingle_words), "texts")
    members = read.where("slice is null").select("row", "doc_id", "text_hash", "set_id", "n")
    full = members.where("n > 0")
    sizes = {r["n"]: r["k"] for r in full.where(f"n <= {2 * LARGEST_LIGHT}").groupBy("n").agg(F.count_distinct("set_id").alias("k")).collect()}
    bound = choose_boundary(sizes, percent)

    # One text stands for all that have the same set.
    one = full.groupBy("set_id").agg(F.min("row").alias("row")).select("row").checkpoint()
    texts = read.where("n > 0").join(broadcast_if_small(one, BROADCAST_ROWS), "row", "left_semi").select("set_id", "n", "parity", "packed")

    # The lists: tokens that several different sets have.
    level = _frequencies(read.where("slice is not null").select("slice", "counts"))
    entries = stored(_entries(texts, level, bound, shingle_words, percent), "entries")
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("k")).where("k > 1").checkpoint()
    lists = stored(entries.join(broadcast_if_small(shared.select("token"), BROADCAST_ROWS), "token"), "lists")

    def pairs(frame: DataFrame) -> DataFrame:
        alike = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
        return frame.where((F.col("a") != F.col("b")) & alike).select("a", "b").distinct()

    def n_across(rows: DataFrame) -> int:
        """How many pairs the lists have whose members are in different groups."""
        k = F.col("k")
        of_list = rows.groupBy("token", "root").agg(F.count(F.lit(1)).alias("k")).groupBy("token").agg((F.sum(k) * F.sum(k) - F.sum(k * k)).alias("pairs"))
        return (of_list.agg(F.sum("pairs")).first()[0] or 0) // 2

    def labelled(groups: DataFrame) -> DataFrame:
        """The lists with each member's group so far, without lists that lie in one group."""
        rows = lists.join(broadcast_if_small(groups, BROADCAST_ROWS), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        apart = rows.groupBy("token").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("token").checkpoint()
        return rows.join(broadcast_if_small(apart, BROADCAST_ROWS), "token", "left_semi")

    def grouped(links: DataFrame, groups: DataFrame | None) -> DataFrame:
        """``set_id, root`` of all linked sets, from the groups so far and further links."""
        both = links if groups is None else links.unionByName(groups.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
        return connected_components(both).select(F.col("node").alias("set_id"), "root")

    # In each round a list has one pivot, and a member is compared with the first pivot of all its lists.
    # The first pivots are the most usual sets, which most edited copies are linked to; later ones are random.
    done = groups = None
    rows = lists.withColumn("root", F.col("set_id"))
    k = F.col("k")
    n_entries, n_before = (x or 0 for x in shared.agg(F.sum(k), F.sum(k * (k - 1) / 2)).first())
    for turn in range(PIVOT_ROUNDS):
        order = F.struct((F.lit(0) if turn else -F.col("usual")).alias("rank"), F.xxhash64("set_id", F.lit(turn)).alias("hash"))
        pivots = rows.groupBy("token").agg(F.min(F.struct(order.alias("o"), F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("root").alias("rb"))).alias("p"))
        met = rows.select("token", F.col("set_id").alias("a"), F.col("n").alias("na"), "root").join(pivots, "token").where("root != p.rb")
        alike = F.least("na", "p.nb") * 100 >= F.greatest("na", "p.nb") * percent
        met = met.where(alike).groupBy("a", "na").agg(F.min("p").alias("p")).select("a", "na", "p.b", "p.nb")
        near = pairs(met).checkpoint()
        found = _linked(near, texts, shingle_words, percent).checkpoint()
        done = near if done is None else done.unionByName(near)
        groups = grouped(found, groups)
        rows = labelled(groups)
        n_pairs = n_across(rows)
        log.info("after round %d, %d list entries give %d pairs", turn + 1, n_entries, n_pairs)
        if n_pairs <= PAIRS_PER_ENTRY * n_entries or 2 * n_pairs > n_before:
            break
        n_before = n_pairs

    # Then all members of groups that are still apart.
    left = rows.join(broadcast_if_small(texts.select("set_id", "parity"), BROADCAST_ROWS), "set_id")
    right = left.select("token", F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("root").alias("rb"), F.col("place").alias("ib"), F.col("parity").alias("pb"))
    left = left.select("token", F.col("set_id").alias("a"), F.col("n").alias("na"), "root", F.col("place").alias("ia"), F.col("parity").alias("pa"))
    across = left.join(right, "token").where((F.col("root") < F.col("rb")) & _may_link(percent))
    both_ways = done.unionByName(done.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = _linked(pairs(across).join(both_ways, ["a", "b"], "left_anti").checkpoint(), texts, shingle_words, percent).checkpoint()
    groups = grouped(found, groups)
    of_set = full.groupBy("set_id").agg(F.min("doc_id").alias("own")).join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = of_set.groupBy("root").agg(F.min("own").alias("component_id"))
    named = of_set.join(smallest, "root").select("set_id", "component_id").checkpoint()
    return members.join(named, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash",
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each group of linked texts the row with the smallest ``doc_id`` stays.

    Texts without words all stay, once for each id. Of repeated rows with the
    smallest id one stays, as does one row for each text of a group without ids.
    """
    groups = group_similar(docs, **options)
    keep = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("kept")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("kept"))
    once = rows.join(keep, same, "left_semi").withColumn("id", F.col("doc.doc_id")).dropDuplicates(["id", "hash"])
    return once.select("doc.*")


def similar_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-duplicates of each other."""
    return group_similar(read_table(spark, tables_dir, "documents")).drop("text_hash")
