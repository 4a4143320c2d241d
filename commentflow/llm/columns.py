"""Column expressions shared by the text operators: words, shingle hashes and text keys."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16_000_000  # of executor and driver memory for one broadcast table
# ASCII white space: space and the control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def text_key(text: Column) -> Column:
    """A 16-byte fingerprint of a text: equal texts share it, so results can be joined back by it."""
    return F.unhex(F.md5(text))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII texts take the fast built-in."""
    plain = F.lower(text)
    return F.when(F.bit_length(text) == F.length(text) * 8, plain).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def space_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def shingle_hashes(hashes: Column, n_words: int) -> Column:
    """64-bit hashes of all runs of ``n_words`` neighbours in an array of word hashes, in order.

    ``hashes`` must be a plain column: the array is zipped with shifted copies
    of itself, so the per-element function never refers back to it.
    """
    if n_words == 1:
        return hashes
    shifted = [hashes.alias("w0"), *[F.slice(hashes, F.lit(i + 1), F.size(hashes)).alias(f"w{i}") for i in range(1, n_words)]]
    runs = F.slice(F.arrays_zip(*shifted), F.lit(1), F.greatest(F.size(hashes) - (n_words - 1), F.lit(0)))
    return F.transform(runs, lambda z: F.xxhash64(z))


def row_bytes(frame: DataFrame) -> int:
    """About how much memory a row takes in a broadcast table: its values and what finding it needs."""
    widths = {"bigint": 8, "int": 4, "boolean": 1, "binary": 32, "string": 64}
    return 48 + sum(widths.get(f.dataType.simpleString(), 128) for f in frame.schema.fields)


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Mark a frame for a broadcast join only when its measured row count is within the bound.

    The bound is ``max_rows``, or as many rows as fit in ``BROADCAST_BYTES`` if
    those are fewer. Counting stops at the bound.
    """
    bound = min(max_rows, BROADCAST_BYTES // row_bytes(frame))
    return F.broadcast(frame) if frame.limit(bound + 1).count() <= bound else frame
