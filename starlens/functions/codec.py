"""Decoding of base64 README content into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical base64 alphabet with at most two padding characters at the end.
# Length is checked separately (a multiple of 4), which keeps the pattern a
# single character class that Java matches without recursion on long inputs.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}$"


def strip_line_breaks(c: Column) -> Column:
    return F.regexp_replace(c, r"[\r\n]", "")


def is_base64(c: Column) -> Column:
    """True when ``c`` (line breaks already removed) is valid padded base64."""
    return c.rlike(BASE64_TEXT) & ((F.length(c) % 4) == 0)


def decode_base64_text(content: Column) -> Column:
    """Line-wrapped base64 content to UTF-8 text.

    CR and LF are removed first. Invalid base64 (alphabet, length or padding)
    and null give null; empty content gives ''. Invalid UTF-8 byte sequences
    become U+FFFD.
    """
    s = strip_line_breaks(content)
    decoded = F.make_valid_utf8(F.unbase64(s).cast("string"))
    return F.when(is_base64(s), decoded)
