"""CSV exports with a header, written and read back without loss.

Writing keeps leading and trailing white space, escapes quotes by doubling them, and
writes NULL as an unquoted empty field but empty text as ``""``.  Reading understands
the same conventions (records may span lines), so NULL, empty text, commas, quotes,
tabs, no-break spaces and long values all survive a round trip.  The one string that
cannot round-trip is a lone NUL character, which the reader uses as its NULL marker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as CSV part files with a header line."""
    df.write.mode(mode).options(**{**_COMMON, **options}).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files whose header names the columns; every column is text.

    ``types`` casts named columns afterwards (for example ``{"row_index": "bigint"}``);
    no schema inference pass is made over the data.
    """
    opts = {**_COMMON, "multiLine": "true", "nullValue": "\u0000", "emptyValue": "", **options}
    df = spark.read.options(**opts).csv(path)
    if types:
        present = {c: t for c, t in types.items() if c in df.columns}
        df = df.withColumns({c: F.col(f"`{c}`").cast(t) for c, t in present.items()})
    return df
