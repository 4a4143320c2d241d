"""Language identification by compression.

A text in a language compresses best after other text in that language. Each
language gets a raw-content Zstandard dictionary from a bounded sample of
labelled texts; a document goes to the language whose dictionary compresses it
smallest, and is rejected when the runner-up comes too close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.session import ship_package
from commentflow.sources.tables import read_table

UNKNOWN = "und"
DICTIONARY_BYTES = 400_000  # per language
PIECE_CHARS = 1000  # taken from each sampled text
LEVEL, FINE_LEVEL = 9, 13  # the fine level decides what the first leaves close
CLOSE_BYTES = 4
MIN_LEAD = 0.03  # held-out labelled texts lead by more, unless they are too short to tell; texts in other languages rarely do
_NO_LETTERS = re.compile(r"[\W\d_]+")

PREDICTED = "lang_pred string, score double, accepted boolean"


def plain_letters(text: str) -> str:
    """Lower-cased words of letters with single spaces: what languages are compared by."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def train_dictionaries(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per value of ``lang`` from ``text, lang`` rows, rows without either left out.

    About ``2 * dictionary_bytes / PIECE_CHARS`` distinct texts per language are
    drawn by a hash of the text, and one piece from the middle of each is used,
    so at most some hundred kilobytes per language reach the driver.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    want = 2 * dictionary_bytes // PIECE_CHARS
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1_000_000, -(-want * 1_000_000 // n)))])
    start = F.greatest((F.length("text") - PIECE_CHARS) / 2, F.lit(0)).cast("int") + 1
    drawn = rows.where(draw < share[F.col("lang")]).select("lang", F.substring(F.col("text"), start, F.lit(PIECE_CHARS)).alias("piece"), draw.alias("o"))
    pieces: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    for r in sorted(drawn.distinct().collect()):
        pieces[r["lang"]].append(plain_letters(r["piece"]))
    return {lang: " ".join(x).encode()[:dictionary_bytes] for lang, x in pieces.items() if any(x)}


class Compressors:
    """The compressors of all languages at one level."""

    def __init__(self, dictionaries: dict[str, bytes], level: int) -> None:
        import zstandard

        self.all = []
        for content in dictionaries.values():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            self.all.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False))

    def sizes(self, data: bytes) -> list[int]:
        return [len(c.compress(data)) for c in self.all]


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_lead: float = MIN_LEAD) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` and ``accepted`` (replacing such columns).

    ``score`` is the share by which the best size undercuts the second; with a
    single language it is 1. ``accepted`` is false where that lead is under
    ``min_lead``, as it is for most texts in a language without a dictionary. Null texts and texts without a letter are ``und``,
    score 0 and not accepted, as is everything when no dictionary was trained.
    Ties go to the first language in alphabetical order.
    """
    ship_package(docs.sparkSession)
    langs = list(dictionaries)
    docs = docs.drop("lang_pred", "score", "accepted")
    at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse, fine = Compressors(dictionaries, LEVEL), Compressors(dictionaries, FINE_LEVEL)

        def one(text: str | None) -> tuple[str, float, bool]:
            data = plain_letters(text or "").encode()
            if not data or not langs:
                return UNKNOWN, 0.0, False
            if len(langs) == 1:
                return langs[0], 1.0, True
            sizes = coarse.sizes(data)
            best, second = sorted(sizes)[:2]
            if second - best < CLOSE_BYTES:
                sizes = fine.sizes(data)
                best, second = sorted(sizes)[:2]
            lead = 1 - best / second
            return langs[sizes.index(best)], lead, best < second and lead >= min_lead

        for batch in batches:
            found = [one(x.as_py()) for x in batch.column(at)]
            new = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score", "accepted"])

    return docs.mapInArrow(predict, f"{docs.schema.toDDL()}, {PREDICTED}" if docs.columns else PREDICTED)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = train_dictionaries(docs.where(~is_held_out(F.col("doc_id"))))
    found = predict_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def drop_unclear_language(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows whose language can't be told.

    Languages are learned from ``labelled``, or from the rows themselves. Rows
    pass through whole, so columns of any name stay as they are.
    """
    dictionaries = train_dictionaries(docs if labelled is None else labelled)
    whole = docs.select("text", F.struct(*docs.columns).alias("row"))
    return predict_languages(whole, dictionaries).where("accepted").select("row.*")
