"""The current track catalog from exports that keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.cleaning import drop_sparse_rows
from strandline.plans.cleaning import parse_table
from strandline.plans.specs import TRACKS, CleaningSpec

LISTING = ["track_id", "track_genre"]


def newest_listings(rows: DataFrame, spec: CleaningSpec = TRACKS) -> DataFrame:
    """The newest valid row of every listing, a track in a genre, over all export rows so far.

    Each row is checked and parsed alone, so neither the order of arrival nor the division into
    micro-batches matters.  Invalid rows and rows without a track code never replace a valid
    one.  The row with the larger ``row_index`` is newer; on a stream the state holds one row a
    listing.
    """
    typed = parse_table(drop_sparse_rows(rows, spec.row_fraction), spec)
    valid = typed.where(spec.validity(typed.columns) & F.col("track_id").isNotNull())
    others = [name for name in rows.columns if name not in (*LISTING, "row_index")]
    newest = valid.groupBy(*LISTING).agg(F.max(F.struct("row_index", *others)).alias("newest"))
    return newest.select(*LISTING, "newest.*").select(*rows.columns)
