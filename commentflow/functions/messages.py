"""Message column functions: payload decoding, the comment envelope, message and result JSON.

All of them are JVM expressions (no Python UDF), so they stay in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error reasons of an unscorable message.
NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
NO_COMMENT = "no_comment"
COMMENT_NOT_STRING = "comment_not_string"
NOT_OBJECT = "not_object"
MODEL_ERROR = "model_error"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_decode(value: Column | str) -> Column:
    """Decode record bytes as UTF-8; each maximal ill-formed subsequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def payload_is_valid_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8, null for a null payload."""
    return F.is_valid_utf8(_col(value).cast("string"))


def envelope_parse(payload: Column | str) -> Column:
    """A decoded payload parsed as the first of two elements of a JSON array; null when it is no JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit(",0]")))


def envelope_extract(payload: Column | str, parsed: Column | None = None) -> Column:
    """Take the comment from a decoded payload.

    Returns ``struct<text string, error string, is_json boolean>``:

    * null payload -> error ``null_payload``; '' -> ``empty_payload``;
    * a payload that is exactly one strict JSON value (no NaN, single quotes,
      trailing text or comma, byte-order mark, repeated member names):
      an object whose ``comment`` is a non-empty string gives that string;
      a missing, null or empty ``comment`` gives ``no_comment``; any other
      member type ``comment_not_string``; a non-object ``not_object``;
    * anything else is plain text, scored as it is.

    Strictness comes from parsing the payload twice inside a JSON array,
    ``[p,0]`` and ``[p]``. The variant parser rejects malformed input but
    ignores text after a complete value; requiring two elements in the first
    parse and one in the second rules out a payload that closes the array early
    and hides trailing text. The second parse only runs for payloads holding ']'.

    ``parsed`` is a column that already holds ``envelope_parse(payload)``. With
    it each payload is parsed once, however often the result is referred to.
    """
    p = _col(payload)
    two = envelope_parse(p) if parsed is None else parsed
    n_two = F.size(F.try_variant_get(two, "$", "array<variant>"))
    # Only a payload containing ']' can close the array early, so only those need the second parse.
    one = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]")))
    single = F.when(~p.contains("]"), F.lit(True)).otherwise(
        F.coalesce(F.size(F.try_variant_get(one, "$", "array<variant>")) == 1, F.lit(False))
    )
    is_json = two.isNotNull() & (n_two == 2) & single

    is_object = F.try_variant_get(two, "$[0]", "map<string,variant>").isNotNull()
    comment = F.try_variant_get(two, "$[0].comment", "variant")
    comment_type = F.schema_of_variant(comment)
    comment_text = F.try_variant_get(comment, "$", "string")

    error = (
        F.when(p.isNull(), F.lit(NULL_PAYLOAD))
        .when(p == F.lit(""), F.lit(EMPTY_PAYLOAD))
        .when(~is_json, F.lit(None).cast("string"))
        .when(~is_object, F.lit(NOT_OBJECT))
        .when(comment.isNull() | F.is_variant_null(comment), F.lit(NO_COMMENT))
        .when(comment_type != F.lit("STRING"), F.lit(COMMENT_NOT_STRING))
        .when(comment_text == F.lit(""), F.lit(NO_COMMENT))
    )
    text = (
        F.when(p.isNull() | (p == F.lit("")), F.lit(None).cast("string"))
        .when(~is_json, p)
        .when(is_object & (comment_type == F.lit("STRING")) & (comment_text != F.lit("")), comment_text)
    )
    return F.struct(
        text.alias("text"),
        error.alias("error"),
        F.coalesce(is_json & p.isNotNull(), F.lit(False)).alias("is_json"),
    )


def message_encode(comment: Column | str) -> Column:
    """UTF-8 bytes of ``{"comment": <comment>}``; non-ASCII characters stay unescaped."""
    return F.to_json(F.struct(_col(comment).alias("comment"))).cast("binary")


def result_encode(prediction: Column | str, p0: Column | str, p1: Column | str, error: Column | str) -> Column:
    """JSON result text: ``prediction`` (null on error) and ``probabilities`` ([] on error)."""
    probs = F.when(_col(error).isNull(), F.array(_col(p0), _col(p1))).otherwise(
        F.array().cast("array<double>")
    )
    pred = F.when(_col(error).isNull(), _col(prediction).cast("int"))
    return F.to_json(
        F.struct(pred.alias("prediction"), probs.alias("probabilities")),
        {"ignoreNullFields": "false"},
    )


RESULT_SCHEMA = "prediction float, probabilities string"


def result_parse(result: Column | str) -> Column:
    """Parse a result text with the fixed output schema (float label, probabilities as text)."""
    return F.from_json(_col(result), RESULT_SCHEMA)
