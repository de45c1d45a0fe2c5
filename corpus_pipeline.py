"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, sanitise, mix.

Each stage takes the documents that the one before it kept.  Rows need no ids: stages tell
rows apart by id and text together, so null and repeated ids do no harm.  Null texts are
treated as empty.  Columns other than ``doc_id``, ``text``, ``source`` and ``n_chars`` pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.llm.contamination import benchmark_overlaps
from strandline.llm.disclosure import sanitised
from strandline.llm.mixing import mixed_documents
from strandline.llm.simhash import near_duplicates
from strandline.llm.toxicity import TOXIC, fit_toxicity, held_out
from strandline.session import read_table, scratch_path


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it in any letter case."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _identity() -> Column:
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("content"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(fit_toxicity(docs, labels).score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, _identity())
    groups = near_duplicates(keyed.select(key, "text"), id_col=key, shingle=3, distance=3)
    first = groups.where("id = component").select(F.col("id").alias(key)).distinct()
    nth = _unused(docs, "nth")
    return (
        keyed.join(first, key, "left_semi")
        .withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(key)))
        .where(F.col(nth) == 1)
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return docs.where(F.size(benchmark_overlaps(read_table(spark, sf_dir, "benchmark"), F.col("text"))) == 0)


def remove_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without personal data and the terms that disclose it."""
    clean = sanitised(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with ``copies``, how often each is taken."""
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    taken = mixed_documents(keyed, id_col=key).where("copies > 0").select(F.col("id").alias(key), "copies").groupBy(key).agg(F.max("copies").alias("copies"))
    copies = taken.withColumnRenamed("copies", _unused(docs, "copies"))
    return keyed.join(copies, key).drop(key)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", remove_private),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
