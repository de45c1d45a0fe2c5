"""Streams over tables stored as one file or as a folder of parts, and other edge cases."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from strandline.functions.parsing import parse_double, parse_int
from strandline.plans import stream_jobs
from strandline.session import read_table
from strandline.sources.streams import SOCKET_LINES_SCHEMA, stored_table_stream


@pytest.mark.parametrize("job", ["kmer_running_totals", "sliding_kmer_counts", "stream_replay_dedup"])
def test_folder_tables_stream_completely(spark, sf001, workdir, monkeypatch, job):
    lines = read_table(spark, sf001, "socket_lines").limit(200).cache()
    lines.coalesce(1).write.parquet(f"{workdir}/written")
    lines.repartition(4).write.parquet(f"{workdir}/parts/socket_lines.parquet")
    part = next(f for f in spark.read.parquet(f"{workdir}/written").inputFiles())
    os.makedirs(f"{workdir}/single")
    shutil.copy(part.removeprefix("file://"), f"{workdir}/single/socket_lines.parquet")
    run = getattr(stream_jobs, job)
    one, parts = (sorted(map(str, run(spark, f"{workdir}/{kind}").collect())) for kind in ("single", "parts"))
    assert one == parts and one
    one_by_one = lambda spark, base: stored_table_stream(spark, base, "socket_lines", SOCKET_LINES_SCHEMA, max_bytes_per_trigger=1)
    monkeypatch.setattr(stream_jobs, "socket_lines_stream", one_by_one)
    assert sorted(map(str, run(spark, f"{workdir}/parts").collect())) == one


def test_numbers_end_with_the_text(spark):
    row = spark.createDataFrame([("12\n",)], "a string").select(parse_int("a"), parse_double(F.col("a"))).first()
    assert tuple(row) == (None, None)
