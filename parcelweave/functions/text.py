"""Text helpers. "Spaces" means U+0020 only; "whitespace" means the six ASCII space characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
)

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def stored_length(text: Column | str) -> Column:
    """Return the length for column width checks: code points, excluding trailing spaces."""
    return length(rtrim(text))


def normalize_parcel_number(pin: Column | str = "pin") -> Column:
    """Strip trailing padding from a fixed-width parcel number for comparison."""
    return rtrim(pin)


def soundex(text: Column) -> Column:
    """Return the American Soundex code of the letters A-Z in ``text``, or null if it has none."""
    return null_if_empty(F.soundex(regexp_replace(text, "[^A-Z]", "")))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, after padding with one space on each side."""
    padded = concat(lit(" "), text, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...))."), 1))


def to_latin1(text: Column | str) -> Column:
    """Encode as Latin-1, replacing each unsupported character with a question mark."""
    return encode(regexp_replace(text, r"[^\x00-\xFF]", "?"), LATIN1)


def decode_text(data: Column, encoding: str) -> Column:
    """Decode bytes, replacing invalid UTF-8 (e.g. from byte-width truncation) with U+FFFD."""
    return (
        make_valid_utf8(data.cast("string"))
        if encoding == UTF8
        else decode(data, encoding)
    )
