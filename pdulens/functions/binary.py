"""Byte-level column expressions.

All of them stay inside Spark's expression engine (whole-stage codegen), so
decoding headers costs no Python round trip.  Offsets are 0-based byte offsets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def byte_slice(payload, offset, width) -> Column:
    """`width` bytes of a binary column starting at 0-based `offset`."""
    return _col(payload).substr(_lit(offset) + 1, _lit(width))


def uint_be(payload, offset, width) -> Column:
    """Big-endian unsigned integer of `width` bytes at `offset`, as BIGINT."""
    return F.conv(F.hex(byte_slice(payload, offset, width)), 16, 10).cast("long")



def latin1(payload) -> Column:
    """One character per byte, so character positions equal byte positions."""
    return F.decode(_col(payload), "ISO-8859-1")


def utf8_lenient(binary) -> Column:
    """UTF-8 text that skips invalid bytes (and drops U+FFFD)."""
    return F.regexp_replace(F.make_valid_utf8(_col(binary).cast("string")), "\ufffd", "")




# One UTF-16 code unit per 4 hex digits: a surrogate pair, a non-surrogate unit
# (kept), or a lone surrogate (matched without the group, so it is dropped).
_UTF16_UNITS = ("((?:D[89AB][0-9A-F]{2}D[C-F][0-9A-F]{2})|(?:[0-9A-C][0-9A-F]{3}|D[0-7][0-9A-F]{2}|"
                "[E-F][0-9A-F]{3}))|(?:D[89A-F][0-9A-F]{2})")


def utf16be_lenient(binary) -> Column:
    """UTF-16 big-endian text that skips lone surrogates and an odd trailing byte."""
    b = _col(binary)
    even = b.substr(F.lit(1), F.length(b) - F.length(b) % 2)
    cleaned = F.regexp_replace(F.upper(F.hex(even)), _UTF16_UNITS, "$1")
    return F.decode(F.unhex(cleaned), "UTF-16BE")
