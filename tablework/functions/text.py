"""String helpers that match the collations, character sets and length semantics of external systems."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    transform,
    translate,
    trim,
    url_encode,
    when,
)

_SUPPLEMENTARY_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def fold_key(text: Column) -> Column:
    """Normalise a key to match an index collation that ignores ASCII case and trailing spaces."""
    return translate(rtrim(text), string.ascii_uppercase, string.ascii_lowercase)


def has_supplementary_char(text: Column) -> Column:
    """Check whether `text` contains a four-byte UTF-8 character, such as an emoji."""
    return text.rlike(_SUPPLEMENTARY_CHAR_PATTERN)


def exceeds_utf16_units(text: Column, limit: int) -> Column:
    """Check whether `text` is longer than `limit` UTF-16 code units. Returns false for null."""
    code_units = length(text) + regexp_count(text, lit(_SUPPLEMENTARY_CHAR_PATTERN))
    return when(octet_length(text) > limit, code_units > limit).otherwise(False)


def safe_file_name(
    text: Column, ascii_only: bool = False, max_bytes: int = 200
) -> Column:
    """Sanitise `text` into a file name prefix that is never hidden and contains no path separators.

    With `ascii_only`, non-ASCII characters are percent-encoded. File systems limit names to 255 bytes,
    so the result is truncated to `max_bytes` at a character boundary.
    """
    words = trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    chars = regexp_extract_all(
        when(words != "", translate(words, " ", "_")).otherwise("unnamed"), lit("."), 0
    )
    encoded_chars = transform(
        F.slice(chars, 1, max_bytes),
        lambda char: url_encode(char) if ascii_only else char,
    )

    def append_if_fits(acc: Column, char: Column) -> Column:
        size = acc["size"] + octet_length(char)
        name = when(size <= max_bytes, concat(acc["name"], char)).otherwise(acc["name"])
        return struct(name.alias("name"), size.alias("size"))

    return aggregate(
        encoded_chars, expr("struct('' AS name, 0 AS size)"), append_if_fits
    )["name"]
