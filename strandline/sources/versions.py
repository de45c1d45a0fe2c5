"""A Parquet table that keeps every version while exports replace its rows by key.

Each export is stored once, below ``rows/first_version=<n>``, and nothing is rewritten: which rows
a version holds follows from the exports that came later.  A row of ``commits`` makes an export
count.  It is written last, so an export that stopped halfway is ignored and can be stored again.
One job at a time may store exports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.session import path_exists

COMMIT = "version int, export string, attempt string"


def stored_exports(spark: SparkSession, path: str) -> DataFrame:
    """``(version, export, attempt)`` of the exports stored so far."""
    if not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], COMMIT)
    return spark.read.schema(COMMIT).parquet(f"{path}/commits")


def store_export(rows: DataFrame, path: str, export: str) -> int:
    """Store ``rows`` as the next version and return its number, which is 1 for the first.

    An export whose name is stored already isn't stored again, so a job that stopped can simply
    be repeated with all its exports.
    """
    spark = rows.sparkSession
    versions = {r.export: r.version for r in stored_exports(spark, path).collect()}
    if export not in versions:
        versions[export] = len(versions) + 1
        attempt = uuid.uuid4().hex
        rows.write.parquet(f"{path}/rows/first_version={versions[export]}/attempt={attempt}")
        commit = spark.createDataFrame([(versions[export], export, attempt)], COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return versions[export]


def row_versions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All rows ever stored, with the first and the last version that holds them.

    An export replaces all earlier rows whose ``key`` it holds.  Rows of one export don't replace
    each other, and rows without a key stay.
    """
    exports = stored_exports(spark, path).collect()
    folders = [f"{path}/rows/first_version={e.version}/attempt={e.attempt}" for e in exports]
    rows = spark.read.option("basePath", f"{path}/rows").option("mergeSchema", True).parquet(*folders).drop("attempt")
    following = F.lead("first_version").over(Window.partitionBy(key).orderBy("first_version"))
    replaced = (
        rows.where(F.col(key).isNotNull()).select(key, "first_version").distinct()
        .withColumn("last_version", following - 1).where("last_version is not null")
    )
    last = F.coalesce("last_version", F.lit(len(exports)))
    return rows.join(replaced, [key, "first_version"], "left").select(*rows.columns, last.alias("last_version"))


def read_version(spark: SparkSession, path: str, key: str, version: int) -> DataFrame:
    """The table as it was after export number ``version``."""
    held = row_versions(spark, path, key).where((F.col("first_version") <= version) & (F.col("last_version") >= version))
    return held.drop("first_version", "last_version")


def version_changes(spark: SparkSession, path: str, key: str, earlier: int, later: int) -> DataFrame:
    """The rows that only one of two versions holds; ``change`` is ``added`` or ``removed``."""
    def held(version: int):
        return F.lit(version).between(F.col("first_version"), F.col("last_version"))

    change = F.when(held(later), "added").otherwise("removed")
    return row_versions(spark, path, key).where(held(earlier) != held(later)).withColumn("change", change).drop("first_version", "last_version")
