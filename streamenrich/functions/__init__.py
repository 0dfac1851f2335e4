"""Column-level codecs built from Spark built-ins: text, base64, JSON numbers, dates."""

from streamenrich.functions.codecs import (
    birth_year,
    decode_base64_text,
    encode_base64_text,
    entries_with_number_text,
    first_element,
    is_json_object,
    iso_utc_timestamp,
    json_field_text,
    json_number_text,
    parse_json_columns,
    strict_double,
    strict_utf8,
    utc_date,
    utc_iso_millis,
    utf8_text,
)

__all__ = [
    "birth_year",
    "decode_base64_text",
    "encode_base64_text",
    "entries_with_number_text",
    "first_element",
    "is_json_object",
    "iso_utc_timestamp",
    "json_field_text",
    "json_number_text",
    "parse_json_columns",
    "strict_double",
    "strict_utf8",
    "utc_date",
    "utc_iso_millis",
    "utf8_text",
]
