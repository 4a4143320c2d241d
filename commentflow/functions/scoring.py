"""Scoring column functions: the stand-in model, softmax, threshold label, token encoding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from commentflow.functions.text import words

DEFAULT_THRESHOLD = 0.3
MAX_LENGTH = 256
MAX_CONTENT_TOKENS = MAX_LENGTH - 2  # room for the start and end tokens
LOGIT_SCALE = 16.0

# Special token ids of the encoder (RoBERTa-style vocabulary layout).
BOS_ID = 0
PAD_ID = 1
EOS_ID = 2
UNK_ID = 3
FIRST_WORD_ID = 4
DEFAULT_VOCAB_SIZE = 64000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standin_score(text: Column | str, max_tokens: int = MAX_CONTENT_TOKENS) -> Column:
    """Integer score of the stand-in model.

    Tokens are whitespace-separated words; only the first ``max_tokens`` count.
    A token weighs ``((first code point + length) mod 7) - 3`` and the score is
    the sum (0 with no token). It carries no sentiment meaning: it gives every
    message a fixed value so the scoring pipeline can be checked end to end.
    """
    toks = F.slice(words(text), 1, max_tokens)
    return F.aggregate(
        toks,
        F.lit(0),
        lambda acc, t: acc + ((F.ascii(t) + F.length(t)) % 7) - 3,
    )


def standin_logits(text: Column | str) -> Column:
    """``struct<logit0, logit1>`` of the stand-in model: ``[0, score / 16]``."""
    s = standin_score(text)
    return F.struct(F.lit(0.0).alias("logit0"), (s / F.lit(LOGIT_SCALE)).alias("logit1"))


def softmax2(logit0: Column | str, logit1: Column | str) -> Column:
    """``struct<p0, p1>``: softmax of two logits, shifted by the max so it never overflows."""
    l0, l1 = _col(logit0), _col(logit1)
    m = F.greatest(l0, l1)
    e0 = F.exp(l0 - m)
    e1 = F.exp(l1 - m)
    return F.struct((e0 / (e0 + e1)).alias("p0"), (e1 / (e0 + e1)).alias("p1"))


def threshold_label(p1: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when p1 is strictly above ``threshold`` (as doubles), else 0; NaN gives 0."""
    p = _col(p1)
    return (
        F.when(p.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(p), F.lit(0))
        .when(p > F.lit(float(threshold)), F.lit(1))
        .otherwise(F.lit(0))
    )


def logit_cut(threshold: float = DEFAULT_THRESHOLD) -> float:
    """The logit difference above which p1 exceeds ``threshold``: ln(t / (1 - t))."""
    return math.log(threshold / (1.0 - threshold))


def encode_tokens(
    text: Column | str,
    max_length: int = MAX_LENGTH,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
) -> Column:
    """Fixed-width encoder input: ``struct<input_ids, attention_mask, n_tokens>``.

    Words are mapped into the vocabulary by a 64-bit hash (a tokenizer without a
    trained vocabulary), wrapped in start and end tokens, truncated to
    ``max_length`` and padded with PAD_ID; the mask is 1 on real tokens.
    """
    n_words = max_length - 2
    ids = F.transform(
        F.slice(words(text), 1, n_words),
        lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab_size - FIRST_WORD_ID)) + FIRST_WORD_ID).cast("int"),
    )
    body = F.concat(F.array(F.lit(BOS_ID)), ids, F.array(F.lit(EOS_ID)))
    n = F.size(body)
    pad = F.array_repeat(F.lit(PAD_ID), F.lit(max_length) - n)
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(max_length) - n))
    return F.struct(F.concat(body, pad).alias("input_ids"), mask.alias("attention_mask"), n.alias("n_tokens"))
