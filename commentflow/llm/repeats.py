"""Long repeated byte strings across all texts, by enhanced suffix arrays.

A string of ``length`` bytes is repeated when it starts at more than one place
of the corpus. No machine could hold the suffix array of a whole corpus, so it
is cut where no repeat is lost:

- every window of ``length`` bytes picks an anchor, the lowest-hashing short
  string inside it. Equal windows pick the same anchor at the same place, so
  windows whose anchor is unique are not repeated;
- the windows around an anchor fall into blocks by their distance from it. All
  windows of a block share a core; equal windows have equal cores.

The suffixes that follow equal cores make one small suffix array. A stack scan
of its common prefixes gives the tree of intervals; where members of an interval
agree on enough bytes to the left of the core but are no copies of each other
altogether, their windows are repeated. Copies of the same block count before
that, so a passage that a million texts share is one suffix with a count.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import broadcast_if_small, text_key
from commentflow.llm.hashing import GOLDEN, mix, prefix_sums, slice_hashes
from commentflow.session import checkpoint_root, ship_package, work_dir
from commentflow.sources.tables import read_table

LENGTH = 400
ANCHOR_BYTES = 40
BLOCK = 63  # windows of a block at most; their places fit the bits of a positive bigint
BROADCAST_ROWS = 300_000


def find_anchors(sums: np.ndarray, length: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """The runs of windows that share an anchor: first and last window, the anchor's place and its hash."""
    n_windows = len(sums) - length
    if n_windows <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    starts = np.arange(len(sums) - anchor_bytes)
    hashes = slice_hashes(sums, starts, starts + anchor_bytes)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)  # ties go to the left
    width, size = length - anchor_bytes + 1, 1
    while size < width:
        step = min(size, width - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    anchor = (low[:n_windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], n_windows) - 1
    return first, last, anchor[first], hashes[anchor[first]]


def cut_blocks(data: bytes, wanted: set[int], length: int, anchor_bytes: int) -> list[tuple[int, bytes, bytes, int]]:
    """Core hash, bytes before and after the core, and core place, for the blocks around the wanted anchors."""
    sums = prefix_sums(np.frombuffer(data, np.uint8))
    out = []
    for first, last, anchor in zip(*(x.tolist() for x in find_anchors(sums, length, anchor_bytes)[:3])):
        if anchor not in wanted:
            continue
        for c in range((anchor - last) // BLOCK, (anchor - first) // BLOCK + 1):
            core = anchor - c * BLOCK
            out.append((c, max(first, core - BLOCK + 1), core, min(last, core), core - BLOCK + 1 + length))
    if not out:
        return []
    c, low, core, high, end = (np.array(x) for x in zip(*out))
    hashes = mix(slice_hashes(sums, core, end) + c.astype(np.uint64) * GOLDEN).view(np.int64)
    return [(h, data[a:b], data[e : z + length], b) for h, a, b, z, e in zip(hashes.tolist(), low.tolist(), core.tolist(), high.tolist(), end.tolist())]


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    x = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (x.bit_length() + 7) // 8


def repeated_windows(members: list[tuple[bytes, bytes, int]]) -> list[int]:
    """For each member (bytes before the core, bytes after it, copies) the windows found elsewhere.

    Bit ``i`` stands for the window that begins ``i`` bytes before the core.
    """
    order = sorted(range(len(members)), key=lambda i: members[i][1])
    bits = [0] * len(members)
    for i, (before, after, copies) in enumerate(members):
        if copies > 1:  # all its windows
            bits[i] = (1 << (len(before) + 1)) - (1 << (BLOCK - 1 - len(after)))

    def close(left: int, right: int, depth: int, parent: int) -> None:
        """An interval of suffixes with ``depth`` common bytes, ``parent`` of them shared with more suffixes."""
        inside = order[left : right + 1]
        for i in range(BLOCK - 1 - depth, BLOCK - 1 - parent):  # windows with i bytes before the core
            ends = Counter(members[m][0][len(members[m][0]) - i :] for m in inside if len(members[m][0]) >= i)
            if not ends:
                break
            if len(ends) < sum(ends.values()):
                for m in inside:
                    if len(members[m][0]) >= i and ends[members[m][0][len(members[m][0]) - i :]] > 1:
                        bits[m] |= 1 << i

    stack = [(0, 0)]  # common bytes, leftmost suffix
    for k in range(1, len(order) + 1):
        shared = common_prefix(members[order[k - 1]][1], members[order[k]][1]) if k < len(order) else -1
        left = k - 1
        while stack and stack[-1][0] > shared:
            depth, left = stack.pop()
            if k - left > 1:
                close(left, k - 1, depth, max(stack[-1][0] if stack else -1, shared))
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, left))
    return bits


def find_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """``key, copies, group, core, windows``: the repeated windows of every distinct text.

    ``key`` is the text's fingerprint (``text_key``) and ``copies`` how many
    rows have it. Bit ``i`` of ``windows`` is set where the ``length`` bytes from
    ``core - i`` start elsewhere too, a copy of the text aside. Occurrences of
    the same strings share ``group``. Texts without repeats have one row with a
    null group if they have copies, else none.
    """
    if length < 2 * BLOCK + anchor_bytes:
        raise ValueError("length is too small for these blocks")
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    folder = work_dir(spark, "repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = docs.select(text_key(F.col("text")).alias("key"), "text", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")).where("text is not null")
    texts = stored(keyed.groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "texts")
    once = keyed.where(F.octet_length("text") >= length).join(broadcast_if_small(texts.select("key", "id"), BROADCAST_ROWS), ["key", "id"], "left_semi")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [find_anchors(prefix_sums(np.frombuffer(t.as_py().encode(), np.uint8)), length, anchor_bytes)[2:] for t in part.column(1)]
                if found:
                    at, anchor = (np.concatenate(x) for x in zip(*found))
                    keys = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), [len(f[0]) for f in found])))
                    yield pa.RecordBatch.from_arrays([keys, pa.array(at), pa.array(anchor.view(np.int64))], ["key", "at", "anchor"])

    placed = stored(once.select("key", "text").mapInArrow(anchors, "key binary, at bigint, anchor bigint"), "anchors")
    place = F.struct("key", "at")
    shared = placed.groupBy("anchor").agg(F.min(place).alias("x"), F.max(place).alias("y")).where("x < y").select("anchor")
    wanted = placed.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_set("at").alias("wanted")).checkpoint()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(batch.column(0), batch.column(1), batch.column(2)):
                rows = cut_blocks(text.as_py().encode(), set(places.as_py()), length, anchor_bytes)
                if rows:
                    group, before, after, core = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(rows), pa.binary()), pa.array(group, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary()), pa.array(core, pa.int64())],
                        ["key", "group", "before", "after", "core"],
                    )

    cut = once.join(broadcast_if_small(wanted, BROADCAST_ROWS), "key").select("key", "text", "wanted")
    cut = stored(cut.mapInArrow(blocks, "key binary, group bigint, before binary, after binary, core bigint").distinct(), "blocks")
    members = cut.groupBy("group", "before", "after").agg(F.count(F.lit(1)).alias("copies"))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go on in the next batch."""
        group, own = None, []

        def done() -> pa.RecordBatch:
            bits = repeated_windows(own) if len(own) > 1 or own[0][2] > 1 else [0]
            rows = [(group, m[0], m[1], b) for m, b in zip(own, bits) if b]
            return [*rows]

        out = []
        for batch in batches:
            for g, before, after, copies in zip(*(c.to_pylist() for c in batch.columns)):
                if g != group and own:
                    out += done()
                    own = []
                group = g
                own.append((before, after, copies))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["group", "before", "after", "windows"])
                out = []
        if own and (out := done()):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["group", "before", "after", "windows"])

    found = (
        members.repartition("group").sortWithinPartitions("group").mapInArrow(trees, "group bigint, before binary, after binary, windows bigint").checkpoint()
    )
    repeats = cut.join(found, ["group", "before", "after"]).select("key", "group", "core", "windows")
    return texts.select("key", "copies").join(repeats, "key", "left").where("copies > 1 or group is not null")


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Every byte of a repeated string goes; ``kept`` is what remains, as bytes,
    since a string may end inside a character. Null texts count as empty.
    """
    spans = F.collect_list(F.when(F.col("group").isNotNull(), F.struct("core", "windows")))
    found = find_repeats(docs, length, anchor_bytes).groupBy("key").agg(F.max("copies").alias("copies"), spans.alias("repeats")).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copies, repeats in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = (text.as_py() or "").encode()
                change = np.zeros(len(data) + 1, np.int64)
                if (copies.as_py() or 0) > 1 and len(data) >= length:
                    change[0], change[-1] = 1, -1
                for r in repeats.as_py() or ():
                    starts = r["core"] - np.array([i for i in range(BLOCK) if r["windows"] >> i & 1])
                    change[starts] += 1
                    change[starts + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(broadcast_if_small(found, BROADCAST_ROWS), "key", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "copies", "repeats").mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere in the corpus, and a checksum of the rest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
