"""Words of a text: runs of digits, letters a-z and non-ASCII characters.

Only A-Z is lower-cased. The Spark expression and the byte functions agree.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """The words of a text column in order; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS), "")


def spaced_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, each with one space before and after."""
    return b" " + b" ".join(text.lower().translate(_TO_SPACE).split()) + b" "


def utf8_values(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; nulls become empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
