"""Cleaning of free-text operational fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal text that operators type for "no value".
NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_text_to_empty(c: Column | str, null_too: bool = False) -> Column:
    """'null' becomes ''; SQL NULL becomes '' only when ``null_too``."""
    c = _col(c)
    out = F.when(c == F.lit(NULL_TEXT), F.lit("")).otherwise(c)
    return F.coalesce(out, F.lit("")) if null_too else out


def is_blank_or_null(c: Column | str) -> Column:
    """True for NULL, '' and the text 'null' (the three spellings of missing)."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NULL_TEXT))


def strip_charset(c: Column | str, chars: str) -> Column:
    """Strip every leading and trailing character found in ``chars``."""
    return F.btrim(_col(c), F.lit(chars))


def leading_decimal(c: Column | str) -> Column:
    """The leading decimal number of a text ('23.4 km' -> 23.4), else NULL."""
    txt = F.regexp_extract(_col(c), r"^\s*(\d+(?:\.\d+)?)", 1)
    return txt.try_cast("decimal(20,6)")  # no match gives '', which casts to NULL


def leading_integer(c: Column | str) -> Column:
    """The leading integer of a text ('115 minutes' -> 115), else NULL."""
    txt = F.regexp_extract(_col(c), r"^\s*(\d+)", 1)
    return txt.try_cast("bigint")  # no match gives '', which casts to NULL


def id_list(c: Column | str, sep: str = ", ") -> Column:
    """Split a delimited id list into ``array<int>``; '', 'null' and NULL give []."""
    c = _col(c)
    parts = F.split(c, sep.replace(" ", r"\s*") if sep == ", " else sep)
    ids = F.filter(
        F.transform(parts, lambda p: F.trim(p).try_cast("int")), lambda x: x.isNotNull()
    )
    return F.when(is_blank_or_null(c), F.array().cast("array<int>")).otherwise(ids)
