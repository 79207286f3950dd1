"""Detect and decode the character sets that suppliers use: UTF-8, windows-1251 and latin1.

Decoding as latin1 turns every byte into the character of the same number. That lets string functions
inspect raw bytes, and lets ``translate`` decode windows-1251, which Spark's ``decode`` does not accept.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_replace,
    startswith,
    substr,
    translate,
    when,
)

_LATIN1 = "ISO-8859-1"
_UNDEFINED_IN_1251 = b"\x98"
_UPPER_HALF_OF_1251 = bytes(range(128, 256)).replace(_UNDEFINED_IN_1251, b"")

# The well-formed UTF-8 sequences of two to four bytes (RFC 3629, section 4).
_MULTIBYTE_SEQUENCE = "|".join(
    (
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    )
)


def as_latin1(content: Column) -> Column:
    """Decode bytes as latin1, producing one character per byte."""
    return decode(content, _LATIN1)


def is_utf8(content: Column) -> Column:
    return is_valid_utf8(content.cast("string"))


def is_windows_1251(content: Column) -> Column:
    return ~contains(content, lit(_UNDEFINED_IN_1251))


def count_high_bytes(content: Column) -> Column:
    """Count the bytes above 127. After latin1 decoding, each takes two bytes in Spark's UTF-8 strings."""
    return (octet_length(as_latin1(content)) - octet_length(content)).cast("bigint")


def detect_encoding(content: Column) -> Column:
    """The narrowest of ascii, utf-8-sig, utf-8, windows-1251 and latin1 that fits all the bytes."""
    utf8_variant = (
        when(length(content.cast("string")) == octet_length(content), "ascii")
        .when(startswith(content, lit(codecs.BOM_UTF8)), "utf-8-sig")
        .otherwise("utf-8")
    )
    return (
        when(is_utf8(content), utf8_variant)
        .when(is_windows_1251(content), "windows-1251")
        .otherwise("latin1")
    )


def encoding_confidence(
    content: Column, encoding: Column, high_byte_count: Column
) -> Column:
    """Return a confidence score between 0 and 1 for the detected ``encoding``.

    Valid UTF-8 scores 1. Cyrillic words are runs of high bytes, whereas Western accented letters are usually isolated,
    so a single-byte charset scores the fraction of high bytes that match its expected pattern.
    """
    non_cyrillic_text = regexp_replace(
        as_latin1(content), r"[\xA8\xB8\xC0-\xFF]{2,}+", ""
    )
    cyrillic_ratio = (
        octet_length(content) - length(non_cyrillic_text)
    ) / high_byte_count
    return (
        when(encoding == "windows-1251", cyrillic_ratio)
        .when(encoding == "latin1", 1 - cyrillic_ratio)
        .otherwise(1.0)
    )


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return when(
        text.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"), substr(text, lit(2))
    ).otherwise(text)


def decode_as(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding returned by ``detect_encoding``, preserving any byte-order mark."""
    cyrillic = translate(
        as_latin1(content),
        _UPPER_HALF_OF_1251.decode("latin1"),
        _UPPER_HALF_OF_1251.decode("windows-1251"),
    )
    return (
        when(encoding == "windows-1251", cyrillic)
        .when(encoding == "latin1", as_latin1(content))
        .otherwise(content.cast("string"))
    )


def decode_utf8_lossy(raw_text: Column) -> Column:
    """Decode ``as_latin1`` text as UTF-8, dropping bytes that are not part of a valid sequence."""
    valid_text = regexp_replace(
        raw_text, rf"(?=[\x80-\xFF])(?:({_MULTIBYTE_SEQUENCE})|[\x80-\xFF])", "$1"
    )
    return encode(valid_text, _LATIN1).cast("string")
