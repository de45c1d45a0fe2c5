"""Safe parsing of exported CSV text into numbers, flags and normalized names.

Numbers are parsed through text: every thousands comma and the surrounding spaces are
removed, then the rest must be a plain signed integer (for ``int``/``bigint``) or a
decimal with an optional exponent (for ``double``).  Anything else, and integers out of
range, become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_thousands(c: Column | str) -> Column:
    """The value as text without commas and without leading or trailing spaces."""
    return F.trim(F.regexp_replace(_col(c).cast("string"), ",", ""))


def _parse(c: Column | str, pattern: str, type_name: str) -> Column:
    text = strip_thousands(c)
    return F.when(text.rlike(pattern), text.try_cast(type_name)).cast(type_name)


def parse_int(c: Column | str) -> Column:
    """32-bit integer, NULL for junk, decimals or overflow ('1,5' is 15, '73.0' is NULL)."""
    return _parse(c, INTEGER_TEXT, "int")


def parse_bigint(c: Column | str) -> Column:
    """64-bit integer with the rules of :func:`parse_int`."""
    return _parse(c, INTEGER_TEXT, "bigint")


def parse_double(c: Column | str) -> Column:
    """Double; accepts decimals and exponents, NULL for anything else."""
    return _parse(c, DECIMAL_TEXT, "double")


def parse_flag(c: Column | str) -> Column:
    """1 for 'true', 0 for 'false' (after trimming spaces and lower-casing), else NULL."""
    t = F.lower(F.trim(_col(c).cast("string")))
    return F.when(t == "true", F.lit(1)).when(t == "false", F.lit(0)).cast("int")


def normalize_text(c: Column | str) -> Column:
    """Lower-case and strip leading and trailing spaces only (tabs and no-break spaces stay)."""
    return F.trim(F.lower(_col(c)))
