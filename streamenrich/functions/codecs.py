"""Scalar codecs as Spark Column expressions.

All of them stay inside the JVM (no Python UDF) and never fail on dirty input: a value that
cannot be decoded becomes null instead of raising, also with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard base64 (RFC 4648 alphabet) with padding and without line breaks.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Java's shortest decimal text for doubles of magnitude >= 1e7 or < 1e-3, e.g. 1.777131940237E12.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"

# A finite decimal number as text: optional sign, digits with an optional fraction, exponent.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Risk dates: yyyy-MM-ddTHH:mm:ss, an optional fraction and a trailing Z (UTC).
_ISO_UTC_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z\z"
_ISO_UTC_ANY_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

_MICROS_PER_DAY = 86_400_000_000

# Field of an object that is parsed behind a JSON text, to tell whether the text ended before it.
_TEXT_END = "__end_of_text__"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes read as UTF-8; each invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def strict_utf8(c: Column | str) -> Column:
    """Bytes read as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(_col(c).cast("string"))


def decode_base64_text(c: Column | str) -> Column:
    """Base64 text decoded to UTF-8 text; null for invalid base64 or invalid UTF-8."""
    c = _col(c)
    return F.when(c.rlike(_BASE64), strict_utf8(F.try_to_binary(c, F.lit("base64"))))


def encode_base64_text(c: Column | str) -> Column:
    """UTF-8 bytes of a text as base64, without the line breaks Spark inserts every 76 chars."""
    return F.regexp_replace(F.base64(F.encode(_col(c), "UTF-8")), r"[\r\n]", "")


def first_element(entries: Column | str) -> Column:
    """The element of an entry array's first entry; null for a missing or empty array."""
    return F.get(_col(entries), 0)["element"]


def json_number_text(c: Column | str) -> Column:
    """Text of a JSON number parsed into a string field, with its written digits.

    A string field receives Java's shortest text of the parsed double: positional for ordinary
    magnitudes (7, 7.0, 3.5, -0.5) and scientific for large or tiny ones (1.777131940237E12).
    The scientific form is rewritten positionally (1777131940237.0), fraction zeros at the end
    dropped but one fraction digit kept. Other text passes through unchanged.
    """
    c = _col(c)
    sign = F.regexp_extract(c, _SCIENTIFIC, 1)
    digits = F.concat(F.regexp_extract(c, _SCIENTIFIC, 2), F.regexp_extract(c, _SCIENTIFIC, 3))
    exp = F.regexp_extract(c, _SCIENTIFIC, 4).cast("int")
    n = F.length(digits)
    int_part = (
        F.when(exp < 0, F.lit("0"))
        .when(n > exp + 1, F.substr(digits, F.lit(1), exp + 1))
        .otherwise(F.rpad(digits, exp + 1, "0"))
    )
    frac_part = (
        F.when(exp < 0, F.concat(F.repeat(F.lit("0"), -exp - 1), digits))
        .when(n > exp + 1, F.substr(digits, exp + 2))
        .otherwise(F.lit(""))
    )
    frac_part = F.regexp_replace(frac_part, "0+$", "")
    frac_part = F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    positional = F.concat(sign, int_part, F.lit("."), frac_part)
    return F.when(c.rlike(_SCIENTIFIC), positional).otherwise(c)


def _json_value(source: Column | str, path: str, kind: str) -> Column:
    return F.try_variant_get(F.try_parse_json(_col(source)), path, kind)


def json_field_text(c: Column | str, source: Column | str, path: str) -> Column:
    """Text of the field ``c`` that was parsed from the JSON text ``source`` at ``path``: a number
    with its written digits, a string as it is."""
    c = _col(c)
    # Only text in scientific form is ambiguous, so few rows are parsed again.
    kind = F.schema_of_variant(_json_value(source, path, "variant"))
    return F.when(c.rlike(_SCIENTIFIC) & (kind == "STRING"), c).otherwise(json_number_text(c))


def entries_with_number_text(entries: Column | str, source: Column | str, path: str) -> Column:
    """Parsed entries (element, score) with each score as ``json_field_text`` gives it; ``path`` is
    that of their array in the JSON text ``source``."""
    entries = _col(entries)
    unclear = F.exists(entries, lambda e: e["score"].rlike(_SCIENTIFIC))
    written = F.when(unclear, _json_value(source, path, "array<struct<score: variant>>"))

    def with_text(e: Column, i: Column) -> Column:
        is_string = F.schema_of_variant(F.get(written, i)["score"]) == "STRING"
        score = F.when(e["score"].rlike(_SCIENTIFIC) & is_string, e["score"]).otherwise(
            json_number_text(e["score"]))
        return F.struct(e["element"].alias("element"), score.alias("score"))

    return F.transform(entries, with_text)


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else (null and empty give false)."""
    text = _col(text)
    # Text after the object would close one of the two wrappers early or add to the array.
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & in_array & in_object, F.lit(False))


def strict_double(c: Column | str) -> Column:
    """A decimal number text as DOUBLE; null when not a finite number."""
    c = _col(c)
    d = F.when(c.rlike(_DECIMAL), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def birth_year(c: Column | str) -> Column:
    """Text before the first '-', the whole text when there is none; unvalidated."""
    return F.substring_index(_col(c), "-", 1)


def iso_utc_timestamp(c: Column | str, millis_only: bool = True) -> Column:
    """yyyy-MM-ddTHH:mm:ss[.fraction]Z as a UTC timestamp, null when it does not match.

    With millis_only the fraction, when present, must have exactly three digits.
    """
    c = _col(c)
    pattern = _ISO_UTC_MILLIS if millis_only else _ISO_UTC_ANY_FRACTION
    return F.when(c.rlike(pattern), c.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_iso_millis(ts: Column | str) -> Column:
    """A timestamp as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC, milliseconds truncated."""
    ts = _col(ts)
    written = F.to_json(F.struct(ts.alias("t")), {
        "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"})
    return F.when(ts.isNotNull(), F.get_json_object(written, "$.t"))


def parse_json_columns(
    df: DataFrame, column: Column | str, schema: T.StructType, keep: Iterable[str] = ()
) -> DataFrame:
    """Parse a JSON text column into one column per schema field, next to the kept columns.

    The struct is flattened with inline(array(...)) so the text is parsed once per row even
    when later filters on several fields are pushed below the flattening. Text that is not a
    JSON object, or has more after it, gives a row of nulls.
    """
    # The text and a known object are the elements of one array. Text after the first object would
    # add an element or end the array too early.
    known = T.StructType([*schema.fields, T.StructField(_TEXT_END, T.BooleanType())])
    text = _col(column)
    both = F.concat(F.lit("["), text, F.lit(f',{{"{_TEXT_END}":true}}]'))
    parsed = F.from_json(both, T.ArrayType(known), {"allowSingleQuotes": "false"})
    whole = F.get(F.filter(F.array(parsed), lambda found: (F.size(found) == 2)
                           & F.get(found, 1)[_TEXT_END]
                           & (~F.contains(text, F.lit(_TEXT_END)) | is_json_object(text))), 0)
    return df.select(*keep, F.inline(F.array(F.get(whole, 0)))).drop(_TEXT_END)
