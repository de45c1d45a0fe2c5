"""Physical plans keep the heavy work on the JVM and aggregate before shuffling."""

from dataclasses import replace

import pytest

from strandline.plans import music, stream_jobs, text_jobs
from strandline.plans.cleaning import clean_table, rejected_rows
from strandline.plans.specs import STREAMS, TRACK_EXPORT_COLUMNS, TRACKS


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        text_jobs.corpus_word_counts,
        text_jobs.corpus_kmer_counts,
        text_jobs.word_bigram_counts,
        text_jobs.long_kmer_counts,
        music.typed_tracks,
        music.typed_streams,
        stream_jobs.sender_window_counts,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_evaluation_in_hot_paths(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_word_counts_aggregate_before_the_shuffle_and_read_one_column(spark, sf001):
    df = text_jobs.corpus_word_counts(spark, sf001)
    plan = plan_of(df)
    assert "partial_count" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    df = text_jobs.top_words_per_file(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rejects_handle_a_hot_group_of_copies(spark):
    base = {c: "1" for c in TRACK_EXPORT_COLUMNS}
    rows = []
    for i in range(3000):
        row = dict(base, row_index=7 if i < 1000 else i, track_id="hot" if i < 1000 else f"t{i}")
        rows.append(tuple(row[c] for c in TRACK_EXPORT_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_index' else 'string'}" for c in TRACK_EXPORT_COLUMNS)
    df = spark.createDataFrame(rows, schema).repartition(8)
    rejected = rejected_rows(df, TRACKS)
    reasons = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    # a third of the rows are copies of one row: all but one are duplicates
    assert reasons.get("duplicate") == 999
    plan = plan_of(rejected)
    assert "partial_min" in plan


def test_sessions_of_stored_lines_are_not_grouped_by_sender_alone(spark, sf001):
    plan = plan_of(stream_jobs.sender_sessions(spark, sf001))
    assert "MergingSessions" in plan
    merging = [line for line in plan.splitlines() if "MergingSessions" in line]
    assert all("slice" in line for line in merging)


@pytest.mark.parametrize("median", ["approx", "exact"])
def test_job_count_does_not_grow_with_imputed_columns(spark, sf001, median):
    raw = music.raw_streams(spark, sf001)
    tracker = spark.sparkContext.statusTracker()
    counts = []
    for n, spec in enumerate((replace(STREAMS, impute_columns=STREAMS.impute_columns[:1]), STREAMS)):
        group = f"impute-{median}-{n}"
        spark.sparkContext.setJobGroup(group, group)
        clean_table(raw, spec, median=median)
        counts.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert counts[0] == counts[1]
