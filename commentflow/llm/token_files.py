"""Token ids as flat binary files for training, with 64-bit document offsets.

A written corpus is a folder. For each part there is

- ``part-NAME.ids``: the token ids of its documents on end, little-endian
  unsigned 16-bit integers (32-bit for vocabularies above 65,536 ids);
- ``part-NAME.off``: one little-endian unsigned 64-bit integer per document and
  a last one: where each document begins in the whole corpus, and where the part ends;
- ``part-NAME.doc``: the ids of its documents, little-endian signed 64-bit.

``parts`` is a Parquet table that lists the parts in order. Parts that a failed
or repeated task left behind are not in it. Parts hold ascending document ids.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentflow.llm.files import open_array, write_file
from commentflow.session import ship_package, work_dir
from commentflow.sources.tables import read_table

END_ID = 1
NULL_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the .doc files
CACHED_WORDS = 400_000
GROUP_BYTES = 8_000_000  # of texts encoded together
AS_SPACE = np.arange(256, dtype=np.uint8)
AS_SPACE[[9, 10, 13]] = 32  # tab and line ends
LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))  # never joined to a letter, nor part of a special token

PART = "part string, first_doc bigint, n_docs bigint, n_ids bigint"
INDEX = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space.

    White space separates whatever such a tokenizer joins, so a text's ids are
    those of its words on end. Each distinct word is encoded once and kept. To
    have fewer of them, punctuation after a letter begins a new word, and A-Z
    are lower-cased first, as the tokenizer does.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), 10_000):
            some = words[i : i + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.places.update(zip(some, range(len(self.places), len(self.places) + len(some))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text's ids end. Null texts have none."""
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        data = AS_SPACE[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
        offsets = offsets - offsets[0]
        if b"<|" not in data.tobytes():  # that may begin a special token, which is never lower-cased
            upper = (data >= ord("A")) & (data <= ord("Z"))
            upper[:-1] &= data[1:] < 128  # a combining mark may follow, and lower-casing comes after composing
            data[upper] += 32

        # A word keeps the white space behind it, so words lie on end as Arrow strings do.
        space = data == ord(" ")
        begins = np.zeros(len(data), bool)
        begins[1:] = (space[:-1] & ~space[1:]) | (LETTER[data[:-1]] & PUNCTUATION[data[1:]])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.append(np.flatnonzero(begins), len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.places]
        if len(self.places) + len(new) > CACHED_WORDS:
            self.clear()
            new = distinct
        self._learn(new)

        at = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        first = self.starts[at]
        sizes = self.starts[at + 1] - first
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)]
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets[1:])]


@lru_cache(1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process: its words serve all tasks that the process runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    return WordEncoder(tokenizer_file)


def shuffle_partitions(spark: SparkSession) -> int:
    """Given as a number, Spark keeps it: rows that name whole files are few and small, and would all be merged into one task."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every ``text`` and write the corpus to ``folder``, which must be shared by all executors.

    Null texts count as empty and hold the end id alone. Rows with equal ids
    follow each other in no fixed order; null ids come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    from tokenizers import Tokenizer

    kind = "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        name = uuid.uuid4().hex
        doc_ids, sizes, first = [], [], None
        with write_file(f"{folder}/part-{name}.ids") as out:
            for batch in batches:
                ids = batch.column(0).fill_null(int(NULL_ID)).to_numpy()
                doc_ids.append(ids)
                first = ids[0] if first is None and len(ids) else first
                texts = batch.column(1)
                group = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // GROUP_BYTES
                cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
                for i, to in zip(cuts[:-1], cuts[1:]):
                    found, ends = encoder.encode(texts.slice(i, to - i))
                    sizes.append(np.diff(ends, prepend=0) + 1)
                    out.write(np.insert(found, ends, end_id).astype(kind).tobytes())
        if not sizes:
            return
        sizes = np.concatenate(sizes)
        for suffix, data in ((".doc", np.concatenate(doc_ids).astype("<i8")), (".len", sizes.astype("<u8"))):
            with write_file(f"{folder}/part-{name}{suffix}") as out:
                out.write(data.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [name], "first_doc": [int(first)], "n_docs": [len(sizes)], "n_ids": [int(sizes.sum())]})

    in_order = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(encode, PART).write.parquet(f"{folder}/written")

    # A part begins where all parts before it end: running sums over one row per part.
    before = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/written").withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column("part").to_pylist(), batch.column("base").to_pylist()):
                sizes = open_array(f"{folder}/part-{name}.len", "<u8")
                with write_file(f"{folder}/part-{name}.off") as out:
                    out.write(np.concatenate([[base], base + np.cumsum(sizes)]).astype("<u8").tobytes())
            yield batch

    parts = parts.withColumn("id_type", F.lit(kind)).repartition(shuffle_partitions(spark), "part")
    parts.mapInArrow(place, parts.schema).write.parquet(f"{folder}/parts")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a written corpus: where its ids start, how many there are, and their checksum.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                stem = f"{folder}/part-{part['part']}"
                ids, offsets, docs = (open_array(stem + s, k) for s, k in ((".ids", part["id_type"]), (".off", "<u8"), (".doc", "<i8")))
                local = (offsets - offsets[0]).astype(np.int64)
                for i in range(0, len(docs), 5000):
                    to = min(i + 5000, len(docs))
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(local[i:to], local[i + 1 : to + 1])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs[i:to], mask=docs[i:to] == NULL_ID),
                            pa.array(offsets[i:to].astype(np.int64)),
                            pa.array(np.diff(local[i : to + 1])),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return spark.read.parquet(f"{folder}/parts").select("part", "id_type").repartition(shuffle_partitions(spark), "part").mapInArrow(read, INDEX)


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each one lies.

    The tokenizer defaults to the word-level one in the folder that TOKENIZER_DIR names.
    """
    folder = work_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file, folder)
    return read_token_index(spark, folder)
