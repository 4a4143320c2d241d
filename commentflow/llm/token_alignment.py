"""How the tokens of two tokenizers correspond: the groups between places where tokens of both end.

A long text is cut into chunks of equal length that tasks align on their own.
Tokens never cross a space between two words, so a chunk yields a fragment: the
groups of all words that it holds whole, and the open text before and after
them. Two neighbouring fragments make a larger one, by aligning the open text
where they meet; since it doesn't matter which ones are joined first, a tree of
joins puts a text together from all tasks that hold parts of it.

Each distinct word is aligned once and kept for all texts that a process reads.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import broadcast_if_small, text_key
from commentflow.session import ship_package, work_dir
from commentflow.sources.tables import read_table

SPACE = "▁"  # stands for a space in the pieces of the second tokenizer
# The space between two words; neither tokenizer joins what is before it to what follows.
BETWEEN_WORDS = re.compile(rf"(?<=[^\s{SPACE}]) (?=\S)")
UNEVEN = re.compile(rf"[\s{SPACE}] | (?=\s)|\A | \Z")  # spaces that may not stand between two words
CHUNK_CHARS = 1 << 16
FRAGMENTS = 8  # joined at once
GROUP_CHARS = 500_000
CACHED_WORDS = 200_000
BROADCAST_ROWS = 1_000_000

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>, lossless boolean"
FRAGMENT = f"key binary, at bigint, prefix string, suffix string, {ALIGNED}"
NAMES = [c.split()[0] for c in ALIGNED.split(", ")]


def split_words(text: str) -> list[str]:
    """The words of a text, less the space between them."""
    return BETWEEN_WORDS.split(text) if UNEVEN.search(text) else text.split(" ")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, ``counts`` of them each."""
    ends = np.cumsum(counts)
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[ends] - sums[ends - counts]


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in slices of an array, one slice after the other."""
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)


class WordAligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) word by word."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        alphabet = _byte_alphabet()
        vocabulary = self.a.get_vocab()
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.a_sizes[i] = len(token) if all(c in alphabet for c in token) else 0
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} crosses the end of a word")
            self.b_bytes.append(bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode())
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        # How a token is written where another of its side follows, and where its side of the group ends.
        a, b = range(len(self.a_sizes)), range(len(self.b_sizes))
        self.written = [*(f"{i}," for i in a), *(f"{i}|" for i in a), *(f"{i}," for i in b), *(f"{i};" for i in b)]
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((4, 0), np.int64)  # tokens of A, tokens of B, groups, and whether both spell the word
        self.links = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words; pairs of linked tokens are numbers with the id of A in the upper half."""
        of_a = [e.ids for i in range(0, len(words), 5000) for e in self.a.encode_batch_fast([" " + w for w in words[i : i + 5000]], add_special_tokens=False)]
        of_b = self.b.encode(words, num_threads=1)
        content = self.b_bytes.__getitem__
        sizes = np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words))
        n = np.array([[len(x) for x in of_a], [len(x) for x in of_b]])
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (of_a, of_b))
        good = (_sums(self.a_sizes[a], n[0]) == sizes) & np.fromiter(
            (b"".join(map(content, ids)) == b" " + w.encode() for ids, w in zip(of_b, words)), bool, len(words)
        )
        a, b, n = a[np.repeat(good, n[0])], b[np.repeat(good, n[1])], n * good

        # All words on end: both tokenizers end a token at the end of each.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        a_count, b_count = np.bincount(a_group, minlength=len(both)), np.bincount(b_group, minlength=len(both))
        partners = b_count[a_group]
        links = np.repeat(a, partners) << 32 | b[_slices((np.cumsum(b_count) - b_count)[a_group], partners)]
        word_ends = np.cumsum(sizes * good)
        n_groups = np.diff(np.searchsorted(both, word_ends, side="right"), prepend=0)

        last = lambda group: np.diff(group, append=len(both)) > 0
        shape = len(self.a_sizes), len(self.b_sizes)
        codes = np.concatenate([a + shape[0] * last(a_group), b + 2 * shape[0] + shape[1] * last(b_group)])
        codes = codes[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")]
        texts = list(map(self.written.__getitem__, codes))
        ends = np.cumsum(n.sum(0)).tolist()
        self.groups += ["".join(texts[i:j]) for i, j in zip([0, *ends], ends)]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.sizes = np.concatenate([self.sizes, [*n, n_groups, good]], axis=1)
        self.links = np.concatenate([self.links, links])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(_sums(partners, n[0]))])

    def align(self, texts: list[list[str]]) -> pa.StructArray:
        """The alignment of each text, given by its words."""
        new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in self.places]
        if new:
            if self.places and len(self.places) + len(new) > CACHED_WORDS:
                self.clear()
                return self.align(texts)
            self.learn(new)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        lossless = _sums(self.sizes[3][at], counts) == counts
        at, counts = at[np.repeat(lossless, counts)], counts * lossless
        totals = [_sums(self.sizes[i][at], counts) for i in range(3)]
        written = list(map(self.groups.__getitem__, at))
        ends = np.cumsum(counts).tolist()
        groups = ["".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)]

        sizes = self.first[at + 1] - self.first[at]
        links = self.links[_slices(self.first[at], sizes)]
        ends = np.cumsum(_sums(sizes, counts))
        found = [np.unique(links[i:j], return_counts=True) for i, j in zip([0, *ends], ends)]
        offsets = pa.array(np.cumsum([0, *(len(p) for p, _ in found)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *x]))) for x in ([f[0] for f in found], [f[1] for f in found])]
        columns = [*map(pa.array, totals), pa.array(groups, pa.string()), *lists, pa.array(lossless)]
        return pa.StructArray.from_arrays(columns, NAMES)


@lru_cache(1)
def word_aligner(byte_file: str, piece_file: str) -> WordAligner:
    """The aligner of this process: its words serve all tasks that the process runs."""
    return WordAligner(byte_file, piece_file)


def add_up(parts: list[dict]) -> dict:
    """The alignment of a text from those of its parts, in order."""
    pairs, at = np.unique(np.concatenate([np.array(p["pairs"], np.int64) for p in parts]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, at, np.concatenate([np.array(p["times"], np.int64) for p in parts]))
    return {
        **{k: sum(p[k] for p in parts) for k in ("n_a", "n_b", "n_groups")},
        "groups": ";".join(p["groups"] for p in parts if p["groups"]),
        "pairs": pairs.tolist(),
        "times": times.tolist(),
        "lossless": all(p["lossless"] for p in parts),
    }


def cut_fragment(text: str, aligner: WordAligner) -> dict:
    """The fragment of one chunk: groups of the words that it surely holds whole, between open text.

    ``suffix`` is null where there is no place between words, so that all is open.
    """
    first, *words = split_words(text)
    closed = aligner.align([words[:-1]]).to_pylist()
    return {"prefix": first, "suffix": words[-1] if words else None, **closed[0]}


def join_fragments(parts: list[dict], aligner: WordAligner) -> dict:
    """The fragment of neighbouring fragments, in order."""
    prefix, suffix, closed = parts[0]["prefix"], parts[0]["suffix"], [parts[0]]
    for part in parts[1:]:
        if suffix is None:
            prefix, suffix = prefix + part["prefix"], part["suffix"]
        elif part["suffix"] is None:
            suffix += part["prefix"]
        else:
            closed += aligner.align([split_words(suffix + part["prefix"])]).to_pylist()
            suffix = part["suffix"]
        closed.append(part)
    return {"prefix": prefix, "suffix": suffix, **add_up(closed)}


def close_fragment(part: dict, aligner: WordAligner) -> dict:
    """The alignment of a whole text from its only fragment left."""
    ends = [split_words(x) for x in (part["prefix"], part["suffix"]) if x is not None]
    first, *last = aligner.align(ends).to_pylist()
    whole = add_up([first, part, *last])
    return whole if whole["lossless"] else aligner.align([[""]]).to_pylist()[0]


def _align_long(texts: DataFrame, byte_file: str, piece_file: str, chunk_chars: int, longest: int) -> DataFrame:
    """``key`` and the alignment of each distinct text, from chunks that are spread over all tasks."""

    def one_row(types: dict[str, pa.DataType], row: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({name: pa.array([row[name]], kind) for name, kind in types.items()})

    aligned = dict(zip(NAMES, [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 2 + [pa.bool_()]))
    fragment = {"key": pa.binary(), "at": pa.int64(), "prefix": pa.string(), "suffix": pa.string(), **aligned}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_file, piece_file)
        for batch in batches:
            for row in batch.to_pylist():
                yield one_row(fragment, {**row, **cut_fragment(row["chunk"], aligner)})

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda x: x["at"])
        joined = join_fragments(parts, word_aligner(byte_file, piece_file))
        return pa.Table.from_batches([one_row(fragment, {**joined, "key": parts[0]["key"], "at": parts[0]["at"] // FRAGMENTS})])

    def close(table: pa.Table) -> pa.Table:
        aligner = word_aligner(byte_file, piece_file)
        parts = sorted(table.to_pylist(), key=lambda x: x["at"])
        whole = close_fragment(join_fragments(parts, aligner), aligner)
        return pa.Table.from_batches([one_row({"key": pa.binary(), **aligned}, {**whole, "key": parts[0]["key"]})])

    n_chunks = F.ceil(F.length("text") / chunk_chars)
    chunk = lambda i: F.substring("text", i * chunk_chars + 1, F.lit(chunk_chars))
    chunks = texts.select(text_key(F.col("text")).alias("key"), F.posexplode(F.transform(F.sequence(F.lit(0), n_chunks.cast("int") - 1), chunk)).alias("at", "chunk"))
    # Dropping the copies of a text also deals its chunks out.
    fragments = chunks.select("key", F.col("at").cast("bigint").alias("at"), "chunk").dropDuplicates(["key", "at"]).mapInArrow(cut, FRAGMENT)
    left = -(-longest // chunk_chars)
    while left > FRAGMENTS:
        fragments = fragments.groupBy("key", F.floor(F.col("at") / FRAGMENTS).alias("next")).applyInArrow(join, FRAGMENT)
        left = -(-left // FRAGMENTS)
    return fragments.groupBy("key").applyInArrow(close, f"key binary, {ALIGNED}")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """How the tokens of both tokenizers correspond in every row of ``docs (doc_id, text)``.

    Texts are encoded with a space before them. A group ends wherever tokens of
    both end. ``groups`` lists them as ``a1,a2|b1;a3|b2`` by token ids, ``n_a``,
    ``n_b`` and ``n_groups`` count. ``pairs`` holds each pair of tokens that
    share a group once, the id of A in the upper 32 bits, ``times`` how often.

    Null and empty texts, and texts that the tokens of either side don't spell
    exactly, have no tokens; ``lossless`` is false for them. Rows are
    independent of each other. Texts above ``chunk_chars`` are aligned in parts.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_file, piece_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            group = np.cumsum([len(t) for t in texts]) // GROUP_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                found = aligner.align([split_words(t) for t in texts[a:b]])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *found.flatten()], ["doc_id", *NAMES])

    short = docs.where(F.length("text") <= chunk_chars)
    aligned = short.mapInArrow(align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")
    longest = docs.agg(F.max(F.length("text"))).first()[0] or 0
    if longest <= chunk_chars:
        return aligned
    long = docs.where(F.length("text") > chunk_chars)
    found = _align_long(long.select("text"), byte_file, piece_file, chunk_chars, longest)
    return aligned.unionByName(long.select("doc_id", text_key(F.col("text")).alias("key")).join(found, "key").drop("key"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, best``: how many texts link each pair, and whether no token of B is linked with its token of A in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def alignment_report(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How well the tokens of two tokenizers correspond in each document, against all documents.

    ``n_best`` counts the links to the token that most documents link,
    ``count_sum`` adds up for all links how many documents hold them. The
    tokenizers lie in the folder ``tokenizers``, by default that of TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    folder = work_dir(spark, "alignment")
    files = (os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times").write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    link_counts(aligned).write.parquet(f"{folder}/links")
    counts = broadcast_if_small(spark.read.parquet(f"{folder}/links"), BROADCAST_ROWS)

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    sums = {
        "n_links": F.sum("times"),
        "n_best": F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)),
        "count_sum": F.sum(F.col("times") * F.col("n_docs")),
    }
    found = links.join(counts, links["pairs"] == counts["pair"]).groupBy("row").agg(*[x.alias(name) for name, x in sums.items()])
    return aligned.join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in sums], "groups_sha256"
    )
