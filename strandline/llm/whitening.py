"""Whiten vectors: rotate them onto the principal components of their covariance, at equal scale.

The count, sums and centred products of all vectors are added up on the cluster.  What comes to
the driver has the size of the covariance matrix, which depends on the vectors' length alone.
There the matrix is split into components, and mean and directions are broadcast to whiten
every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.spectral import EPS, eigen
from strandline.session import read_table, scratch_path


@dataclass(frozen=True)
class Whitening:
    """What a set of vectors looks like: their number and sums, and components by falling variance.

    ``directions`` holds unit vectors as columns.  ``count`` is 0 if there are no vectors.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of all variance; NaN if nothing varies."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.full(len(self.variances), np.nan)

    @property
    def varying(self) -> int:
        """How many components vary by more than rounding errors."""
        return int((self.variances > len(self.variances) * EPS * self.variances.max(initial=0)).sum())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if batch.num_rows:
            total = total + _matrix(batch.column(0)).sum(axis=0)
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(mean), len(mean)))
    for batch in batches:
        centred = _matrix(batch.column(0)) - mean
        total += centred.T @ centred
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])


def _added(parts: DataFrame, size: int) -> list:
    values = [0] * size
    for at, total in parts.groupBy("at").agg(F.sum("total")).collect():
        values[at] = total
    return values


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """The covariance of vectors of one length, centred before they are multiplied; divisor ``count``."""
    parts = vectors.select(column).mapInArrow(partial(_products, mean=mean), "at long, total double")
    return np.array(_added(parts, len(mean) ** 2), float).reshape(len(mean), len(mean)) / max(count, 1)


def fit_whitening(vectors: DataFrame, column: str) -> Whitening:
    """Learn the components of all vectors in ``column``, which have one length and no nulls.

    Whole numbers are added up exactly.
    """
    first = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    count, size = first[0], first[1] or 0
    kind = vectors.schema[column].dataType.elementType.simpleString()
    sums = np.array(_added(vectors.select(column).mapInArrow(_sums, f"at long, total {kind}"), size))
    variances, directions = eigen(covariance(vectors, column, sums / max(count, 1), count))
    return Whitening(count, sums, np.maximum(variances, 0), directions)


def whitened(vectors: DataFrame, column: str, fit: Whitening, components: int) -> DataFrame:
    """Add ``whitened``: each vector on the first components, with mean 0 and variance 1 over the fitted vectors.

    Components that don't vary are null.
    """
    kept, varying = min(components, len(fit.variances)), min(components, fit.varying)
    scale = fit.directions[:, :varying] / np.sqrt(fit.variances[:varying])
    shared = vectors.sparkSession.sparkContext.broadcast((fit.sums / max(fit.count, 1), scale))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, directions = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            values = (_matrix(batch.column(batch.schema.get_field_index(column))) - mean) @ directions
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * varying
            white = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, white], [*batch.schema.names, "whitened"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
    found = vectors.mapInArrow(project, f"{schema}, whitened array<double>")
    gap = F.array_repeat(F.lit(None).cast("double"), kept - varying)
    return found.withColumn("whitened", F.concat("whitened", gap)) if kept > varying else found


def _usable(vector: Column) -> Column:
    """Whether a vector can be kept as whole numbers: no null, non-finite or overlong entries."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(1 << 50))), F.lit(False))


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, x)``: vectors in steps of 1/64 as positive whole numbers, so that sums are exact.

    Left out are null and empty vectors, those with a null, non-finite or huge entry (2^50 or
    more), and those whose length isn't the commonest one (the longest of equally common ones).
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("c")).where(_usable(F.col("c")))
    size = F.size("c")
    common = usable.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(size == (common["size"] if common else 1)).select(
        "id", F.transform("c", lambda c: F.floor(c * 64).cast("long") + 1_000_000).alias("x")
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored embedding on the first 32 components of all, one row per component.

    ``deviation`` is the squared distance of a vector from the mean, times the squared number of
    vectors, exact; null if it exceeds a long.  ``identity_error`` is how far the covariance of
    the whitened components is from the identity.
    """
    path = scratch_path(spark, "whole-vectors")
    whole_numbers(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding").write.parquet(path)
    vectors = spark.read.parquet(path)
    fit = fit_whitening(vectors, "x")
    path = scratch_path(spark, "whitened")
    whitened(vectors, "x", fit, 32).write.parquet(path)
    white = spark.read.parquet(path)

    varying = min(32, fit.varying)
    filled = white.select(F.slice("whitened", 1, varying).alias("w")) if varying else white.limit(0)
    error = np.abs(covariance(filled, "w", np.zeros(varying), fit.count) - np.eye(varying)).max(initial=0) if varying else None
    count = F.lit(fit.count).cast("long")
    sums = F.array(*(F.lit(int(s)).cast("long") for s in fit.sums)).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*(F.lit(float(e)) for e in np.nan_to_num(fit.explained))).cast("array<double>")
    return (
        white.withColumn("deviation", deviation)
        .select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).cast("int").alias("component"), count.alias("n"), "deviation", "whitened",
            F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
        )
    )
