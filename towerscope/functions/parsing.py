"""Lenient typed parsing of text fields: numbers, flags and ISO 8601 times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO 8601 date and time: T or space, seconds required, optional fraction.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?"
# Offset at its end: Z, +hh:mm, +hhmm or +hh.  No offset means UTC.
ISO_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def _as_text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number with an optional exponent.  The cast alone would also take
# type suffixes (30d), hexadecimal floats and names such as Infinity.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_double(c: Column | str) -> Column:
    """Text to double; text that is not a finite number gives null."""
    text = _as_text(c)
    d = _try_cast(text, T.DoubleType())
    return F.when(text.rlike(NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def _try_cast(c: Column, t: T.DataType) -> Column:
    return c.try_cast(t)


def to_integral(c: Column | str, t: T.DataType) -> Column:
    """Text to an integer type.  Whole numbers written with a fraction or an
    exponent (``7.0``, ``1e3``) are accepted; other fractions give null."""
    text = _as_text(c)
    d = to_double(text)
    whole = F.when(d == F.floor(d), d).try_cast(t)
    return F.coalesce(F.when(text.rlike(NUMBER), _try_cast(F.trim(text), t)), whole)


def strict_json(text: Column, schema: T.StructType) -> Column:
    """Read text that is one JSON object and nothing else; anything else gives null.

    Spark's parser stops at the end of the first value.  Here the text is the first item
    of a list whose second holds a checksum of it, so whatever else the text brings
    breaks the list or moves the checksum.  The result has one more field, ``_check``.
    """
    item = T.StructType([*schema.fields, T.StructField("_check", T.StringType())])
    check = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_check":"'), check, F.lit('"}]')), T.ArrayType(item),
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    # The test is a lambda over the parsed list, as naming the list twice would parse the text twice.
    whole = F.filter(F.array(parsed), lambda items: (F.size(items) == 2)
                     & (F.get(items, F.lit(1)).getField("_check") == check))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def to_boolean(c: Column | str) -> Column:
    return _try_cast(_as_text(c), T.BooleanType())


def coerce(c: Column | str, t: T.DataType) -> Column:
    """Convert a JSON field read as text to the declared type."""
    if isinstance(t, T.StringType):
        return _as_text(c)
    if isinstance(t, T.DoubleType):
        return to_double(c)
    if isinstance(t, (T.LongType, T.IntegerType)):
        return to_integral(c, t)
    if isinstance(t, T.BooleanType):
        return to_boolean(c)
    return _try_cast(_as_text(c), t)


def iso_timestamp(text: Column | str) -> Column:
    """Read ISO 8601 text as a timestamp; anything else gives null.

    The shape is checked first (Spark's cast alone would also accept bare
    dates and zone names); a text without offset gets ``Z`` appended, so the
    result does not depend on the session time zone.  Texts with an offset,
    the usual ones, are matched against one pattern only.
    """
    t = _as_text(text)
    return F.when(t.rlike(f"{ISO_LOCAL}{ISO_OFFSET}$"), F.try_to_timestamp(t)) \
        .when(t.rlike(f"{ISO_LOCAL}$"), F.try_to_timestamp(F.concat(t, F.lit("Z"))))
