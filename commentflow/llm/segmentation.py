"""Sampled subword segmentation and its inverse.

Every text has a lattice of vocabulary pieces. Forward filtering sums the
weights of all ways to reach each place in it; walking back from the end and
drawing each piece by those sums samples a whole segmentation with exactly its
probability. Draws depend only on the row key and the place in the text, so a
row is always cut the same way, wherever and with whatever rows it is processed.

No piece of the vocabulary joins the end of a word to a following space or to a
line break, so the lattice falls apart into one small lattice per word, and
each distinct word of a batch is filtered once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.hashing import GOLDEN, mix
from commentflow.session import ship_package
from commentflow.sources.tables import read_table

SPACE = "\u2581"  # stands for a space in the vocabulary
BATCH_CHARS = 800_000  # in one lattice; larger ones take more memory and no less time
BYTE_MARK = 0x10FF00  # characters from here stand for single bytes inside a lattice
BREAK = BYTE_MARK + ord("\n")
STEP = 0x100000001B3


def _as_bytes(found: re.Match) -> str:
    return "".join(chr(BYTE_MARK + b) for b in found[0].encode())


def word_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words begin: a word is a line break, or other characters with the spaces before them."""
    space, line_break = chars == ord(" "), chars == BREAK
    begins = line_break.copy()
    begins[1:] |= line_break[:-1] | (space[1:] & ~space[:-1])
    begins[text_starts] = True
    return np.flatnonzero(begins)


class PieceSampler:
    """Samples and decodes segmentations with the vocabulary of a SentencePiece model.

    A piece weighs its rank in the vocabulary to the power ``-alpha``: the
    larger ``alpha``, the more often long and frequent pieces are drawn.
    Characters outside the vocabulary are written as bytes.
    """

    def __init__(self, model_file: str, alpha: float, seed: int) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.seed = np.uint64(seed)
        self.content: list[bytes] = []
        self.pieces: dict[str, tuple[int, float]] = {}
        rank = 0
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.content.append(bytes([value]))
                self.pieces[chr(BYTE_MARK + value)] = (i, -alpha * math.log(model.vocab_size()))
            elif model.is_control(i) or model.is_unknown(i):
                self.content.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} crosses the end of a word")
                rank += 1
                self.content.append(piece.replace(SPACE, " ").encode())
                self.pieces[piece.replace(SPACE, " ")] = (i, -alpha * math.log(rank))
        plain = "".join(re.escape(p) for p in self.pieces if len(p) == 1 and ord(p) < BYTE_MARK)
        self.foreign = re.compile(f"[^{plain}]+")
        # For each length, the hashes that begin some piece, and the piece that ends there.
        self.starts = []
        for size in range(1, max(map(len, self.pieces)) + 1):
            begun = {p[:size] for p in self.pieces if len(p) >= size}
            found = sorted((self.hash(p), *self.pieces.get(p, (-1, 0.0))) for p in begun)
            self.starts.append(tuple(np.array(x, t) for x, t in zip(zip(*found), (np.uint64, np.int32, np.float64))))

    @staticmethod
    def hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * STEP + ord(c)) % 2**64
        return value

    def _edges(self, chars: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that lie in the words: where each starts and ends, its id and its weight."""
        at, value = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        found = []
        for size, (hashes, ids, weights) in enumerate(self.starts):
            inside = at + size < stops[at]
            at, value = at[inside], value[inside]
            value = value * np.uint64(STEP) + chars[at + size]
            near = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            begun = hashes[near] == value
            at, value, near = at[begun], value[begun], near[begun]
            whole = ids[near] >= 0
            found.append((at[whole], at[whole] + size, ids[near[whole]], weights[near[whole]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def lattices(self, chars: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Forward filtering of all words at once: ``places`` characters each, on end in ``chars``.

        Returns for each place its first edge, and for the edges, which follow
        each other place by place with the longest piece first, the running sum
        of their shares (in 32 bits), their piece and its length.
        """
        chars = chars.astype(np.uint64)
        first = np.cumsum(places) - places
        start_of = np.repeat(first, places)
        start, end, piece, weight = self._edges(chars, np.repeat(first + places, places))
        depth = end - start_of[end]
        order = np.argsort((depth << 35) + (end << 5) + (31 - (end - start)))
        start, end, piece, weight, depth = (x[order] for x in (start, end, piece, weight, depth))
        before = np.where(start == start_of[start], len(chars), start - 1)
        total = np.zeros(len(chars) + 1)  # the last one stands for the start of a word
        heads = np.flatnonzero(np.diff(end, prepend=-1) | np.diff(depth, prepend=-1))
        n_edges = np.diff(heads, append=len(end))
        head = np.empty(len(chars), np.int64)
        head[end[heads]] = heads
        upto = np.empty(len(end))
        levels = np.searchsorted(depth[heads], np.arange(places.max() + 1))
        for a, b in zip(levels[:-1], levels[1:]):
            low, high = heads[a], heads[b] if b < len(heads) else len(end)
            own, n = heads[a:b] - low, n_edges[a:b]
            logs = total[before[low:high]] + weight[low:high]
            top = np.maximum.reduceat(logs, own)
            shares = np.exp(logs - np.repeat(top, n))
            whole = np.add.reduceat(shares, own)
            total[end[heads[a:b]]] = top + np.log(whole)
            run = np.cumsum(shares)
            upto[low:high] = (run - np.repeat(run[own] - shares[own], n)) / np.repeat(whole, n)
        sums = np.minimum(upto * 2.0**32, 2.0**32).astype(np.uint64)
        sums[np.append(heads[1:], len(end)) - 1] = 2**32
        return head, sums, piece, end - start + 1

    def encode(self, keys: np.ndarray, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, drawn with its 64-bit key."""
        texts = [self.foreign.sub(_as_bytes, t) for t in texts]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        if not len(chars):
            return [np.zeros(0, np.int32) for _ in texts]
        text_starts = np.cumsum(lengths) - lengths
        starts = word_starts(chars, text_starts[lengths > 0])
        text_of = np.repeat(np.arange(len(texts)), lengths)[starts]
        size = np.diff(starts, append=len(chars))

        # Each distinct word is filtered once.
        offsets = np.append(starts, len(chars)) * 4
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(chars)]).dictionary_encode()
        _, offsets, content = words.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1) // 4
        head, sums, pieces, sizes = self.lattices(np.frombuffer(content, np.uint32, offsets[-1]), np.diff(offsets))

        first = offsets[words.indices.to_numpy()]
        began = starts - text_starts[text_of]
        row = mix(keys.astype(np.uint64) + self.seed * GOLDEN)[text_of]
        live, at = np.arange(len(starts)), size
        steps = []
        counts = np.zeros(len(starts), np.int64)
        while len(live):
            draw = mix(row[live] + (began[live] + at).astype(np.uint64) * GOLDEN) >> np.uint64(32)
            edge = head[first[live] + at - 1]
            beyond = np.flatnonzero(draw >= sums[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[draw[beyond] >= sums[edge[beyond]]]
            steps.append((live, pieces[edge]))
            counts[live] += 1
            at = at - sizes[edge]
            live, at = live[at > 0], at[at > 0]
        ends = np.cumsum(counts)
        out = np.empty(ends[-1], np.int32)
        for back, (words, piece) in enumerate(steps):
            out[ends[words] - 1 - back] = piece
        n_words = np.bincount(text_of, minlength=len(texts))
        return np.split(out, np.concatenate([[0], ends])[np.cumsum(n_words)[:-1]])

    def decode(self, ids) -> str:
        return b"".join(map(self.content.__getitem__, ids)).decode()


@lru_cache(2)
def piece_sampler(model_file: str, alpha: float = 1.0, seed: int = 0) -> PieceSampler:
    """The sampler of this process, built once for all tasks that the process runs."""
    return PieceSampler(model_file, alpha, seed)


def sample_pieces(docs: DataFrame, model_file: str, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``pieces`` (replaced if there is one): a sampled segmentation of ``text``.

    The row key is ``doc_id``; rows that share it draw alike, null counts as
    one more key. Null texts give null, empty ones an empty list.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("pieces")
    text_at, key_at = docs.columns.index("text"), docs.columns.index("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model_file, alpha, seed)
        for batch in batches:
            texts = batch.column(text_at)
            sizes = np.cumsum([len(t) if t else 0 for t in texts.to_pylist()])
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_CHARS, side="right")))
                part = batch.slice(start, stop - start)
                keys = part.column(key_at).cast(pa.int64()).fill_null(-(2**63)).to_numpy()
                own = part.column(text_at).to_pylist()
                ids = sampler.encode(keys, [t or "" for t in own])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=pa.array([t is None for t in own]))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*batch.schema.names, "pieces"])
                start = stop

    return docs.mapInArrow(encode, f"{docs.schema.toDDL()}, pieces array<int>")


def join_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``decoded`` (replaced if there is one): the text that ``pieces`` spell, null for null."""
    ship_package(encoded.sparkSession)
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model_file)
        for batch in batches:
            lists = batch.column(at)
            for i in range(0, len(batch), 200):
                part = lists.slice(i, 200)
                texts = [None if x is None else sampler.decode(x) for x in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 200).columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{encoded.schema.toDDL()}, decoded string")


def default_model() -> str:
    """The subword model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentation_report(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether its pieces spell the document again."""
    model_file = model_file or default_model()
    encoded = sample_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    return join_pieces(encoded, model_file).select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"),
        "pieces",
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )
