"""Typed reading of JSON payload fields, as native Spark column expressions.

Fields whose JSON type matters are decoded as VARIANT by ``from_json``: the
variant keeps the token's own type (integer, exact decimal, double for
exponent forms, string), so a number's literal can be read exactly even
above 2^53, and a quoted number can be told apart from an unquoted one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Instants representable as years 1 to 9999, in milliseconds and seconds.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799

# Optional sign, then digits with an optional dot and digits, or a dot and
# digits; white space around it is allowed.
_WHOLE_NUMBER = r"^\s*([+-]?)(\d+\.?\d*|\.\d*)\s*$"
_WHOLE_NUMBER_PARTS = r"^\s*([+-]?)(\d*)(?:\.\d*)?\s*$"

# ISO-8601 instant: date, T or a space, time, optional fraction, optional
# Z or +hh:mm offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

# Variant types of JSON integers, and of any JSON number.
INTEGRAL_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMBER_KINDS = INTEGRAL_KINDS + ["DOUBLE", "FLOAT"]


def payload_text(value: Column) -> Column:
    """The record payload as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def paired_with_null(value: Column) -> Column:
    """The payload as the first of two elements of a JSON array, the second being null.

    The JSON readers stop after the first complete value and ignore what
    follows. In the array, text after the payload is an error, and a second
    value or a stray bracket changes the number of elements.
    """
    return F.concat(F.lit("["), payload_text(value), F.lit(",null]"))


def strict_json(value: Column, kind: T.DataType) -> Column:
    """The payload as one JSON value of type ``kind``; NULL when it is anything else.

    Single quotes, NaN and Infinity are not JSON. Fields of another type than
    declared are NULL, the rest of the value is kept.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(paired_with_null(value), T.ArrayType(kind), options)
    single = (F.size(pair) == 2) & F.get(pair, F.lit(1)).isNull() & _is_closed(value)
    return F.when(single, F.get(pair, F.lit(0)))


def _is_closed(value: Column) -> Column:
    """Whether a payload does not end the array put around it by a bracket of its own.

    Text that does so is no JSON inside an object. Only payloads with brackets are read again.
    """
    text = payload_text(value)
    field = F.from_json(F.concat(F.lit('{"payload":'), text, F.lit(',"end":1}')), "end INT")
    return ~text.contains("]") | field["end"].isNotNull()


def variant_kind(v: Column) -> Column:
    """The JSON type of a variant field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID..."""
    return F.schema_of_variant(v)


def whole_number_text(text: Column) -> Column:
    """Whole number from text, truncated toward zero; NULL unless the text is a plain number.

    Accepts an optional sign and digits with an optional fraction ("12.",
    ".5" and a lone "." allowed) after trimming white space. A ``0`` is put
    between sign and digits before the cast so ".5" and "-.5" read as 0.
    Exponent forms, other text, empty text and values outside 64 bits give
    NULL.
    """
    zero_padded = F.regexp_replace(text, _WHOLE_NUMBER_PARTS, "$10$2")
    return F.when(text.rlike(_WHOLE_NUMBER), zero_padded.try_cast("bigint"))


def epoch_millis_time(millis: Column) -> Column:
    """Timestamp from epoch milliseconds (fraction kept), NULL outside years 1 to 9999."""
    in_range = millis.between(_MIN_MILLIS, _MAX_MILLIS)
    return F.when(in_range, F.timestamp_millis(millis))


def epoch_seconds_time(seconds: Column) -> Column:
    """Timestamp from epoch seconds (any numeric type), NULL outside years 1 to 9999."""
    in_range = seconds.between(_MIN_SECONDS, _MAX_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def iso_instant(text: Column) -> Column:
    """Instant from ISO-8601 text; text without a zone is UTC. Other text gives NULL."""
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    normal = F.concat(
        F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T"),
        F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    parsed = normal.try_cast("timestamp")
    return F.when(text.rlike(_ISO_INSTANT), parsed)
