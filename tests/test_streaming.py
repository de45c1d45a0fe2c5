import datetime as dt
import glob
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strandline.plans import stream_jobs
from strandline.sources.streams import SOCKET_LINES_SCHEMA, table_stream
from strandline.streaming import aggregates as agg
from strandline.streaming import batch_folders, kmer_batches
from strandline.streaming.sinks import last_attempts, new_attempt, read_appended, read_latest

T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)

ARROW_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("sender", pa.string()),
        ("msg_no", pa.int64()),
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)


def write_batch(folder, index, rows):
    """Write one arriving file; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in ARROW_SCHEMA]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW_SCHEMA)], schema=ARROW_SCHEMA)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def line(seq, seconds, value, sender="feeder-01", msg_no=None, sent_offset=0.0):
    at = T0 + dt.timedelta(seconds=seconds)
    return (seq, at, sender, seq if msg_no is None else msg_no, at - dt.timedelta(seconds=sent_offset), value)


FIXTURE_BATCHES = [
    [line(1, 1, "abcabc"), line(2, 2, "aaaa")],
    [line(3, 11, "ab"), line(4, 12, "")],
    [line(5, 21, "abc"), line(6, 22, "A bc")],
    [line(7, 31, "a😀bc"), line(8, 32, "a: b")],
]

EXPECTED = {
    0: {"abc": 2, "bca": 1, "cab": 1, "aaa": 2},
    20: {"abc": 1, "A b": 1, " bc": 1},
    30: {"a😀b": 1, "😀bc": 1, "a: ": 1, ": b": 1},
}


def _stream(spark, folder):
    return table_stream(spark, folder, SOCKET_LINES_SCHEMA, max_files_per_trigger=1)


def test_kmer_stream_counts_per_batch_and_restarts_cleanly(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    for i, rows in enumerate(FIXTURE_BATCHES[:3]):
        write_batch(src, i, rows)
    shown = []
    kmer_batches.run_kmer_stream(_stream(spark, src), out, ckpt, show=lambda df: shown.append(df.collect())).awaitTermination()
    # the micro-batch of short lines wrote statistics but no counts
    assert sorted(os.listdir(os.path.join(out, "counts"))) == ["batch=0", "batch=2"]
    assert sorted(os.listdir(os.path.join(out, "stats"))) == ["batch=0", "batch=1", "batch=2"]
    # restart with one more file: only the new batch runs, nothing is repeated
    write_batch(src, 3, FIXTURE_BATCHES[3])
    kmer_batches.run_kmer_stream(_stream(spark, src), out, ckpt, show=lambda df: shown.append(df.collect())).awaitTermination()
    counts = kmer_batches.read_batch_counts(spark, out).collect()
    got = {}
    for r in counts:
        second = int((r["batch_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds())
        got.setdefault(second, {})[r["kmer"]] = r["count"]
    assert got == EXPECTED
    assert len(shown) == 3 and all(len(rows) <= 10 for rows in shown)
    stats = {int((r["batch_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): tuple(r)[1:]
             for r in kmer_batches.read_batch_stats(spark, out).collect()}
    assert stats[10] == (2, 2, 0, 0)
    assert stats[0] == (2, 10, 6, 4)


def test_running_totals_survive_a_restart(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    for i, rows in enumerate(FIXTURE_BATCHES[:2]):
        write_batch(src, i, rows)
    agg.run_running_totals(agg.running_kmer_counts(_stream(spark, src)), out, ckpt).awaitTermination()
    for i, rows in enumerate(FIXTURE_BATCHES[2:], start=2):
        write_batch(src, i, rows)
    agg.run_running_totals(agg.running_kmer_counts(_stream(spark, src)), out, ckpt).awaitTermination()
    totals = {r["kmer"]: r["count"] for r in read_latest(spark, out, ["kmer"]).collect()}
    expected = {}
    for batch in EXPECTED.values():
        for k, c in batch.items():
            expected[k] = expected.get(k, 0) + c
    assert totals == expected


def test_first_arrivals_keep_smallest_seq_once(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    # a replay of message 1 arrives in the same file (listed before it) and again later
    write_batch(src, 0, [line(2, 5, "hello", msg_no=1), line(1, 4, "hello", msg_no=1), line(3, 6, "other", msg_no=2)])
    write_batch(src, 1, [line(4, 70, "hello", msg_no=1), line(5, 71, "new", msg_no=3)])
    agg.run_first_arrivals(_stream(spark, src), out, ckpt).awaitTermination()
    write_batch(src, 2, [line(6, 90, "other", msg_no=2)])
    agg.run_first_arrivals(_stream(spark, src), out, ckpt).awaitTermination()
    rows = read_appended(spark, out).orderBy("msg_no").collect()  # replays wrote nothing
    assert [(r["msg_no"], r["seq"]) for r in rows] == [(1, 1), (2, 3), (3, 5)]


def test_a_first_row_that_comes_in_last_is_found(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    for i, row in enumerate([line(5, 70, "hello", msg_no=1), line(2, 4, "hello", msg_no=1), line(7, 90, "hello", msg_no=1)]):
        write_batch(src, i, [row])
        agg.run_first_arrivals(_stream(spark, src), out, ckpt).awaitTermination()
    assert sorted(r["seq"] for r in read_appended(spark, out).collect()) == [2, 5]
    assert [r["seq"] for r in agg.first_arrivals_of(read_appended(spark, out)).collect()] == [2]


def test_a_clock_that_is_set_back_loses_no_first_row(spark, workdir, monkeypatch):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    now = F.current_timestamp
    files = [line(5, 70, "hello", msg_no=1)], [line(2, 4, "hello", msg_no=1), line(3, 5, "new", msg_no=2)], [line(7, 90, "hello", msg_no=1)]
    for i, rows in enumerate(files):
        ahead = F.expr(f"interval {2 - i} hours")
        monkeypatch.setattr(agg.F, "current_timestamp", lambda: now() + ahead)
        write_batch(src, i, rows)
        agg.run_first_arrivals(_stream(spark, src), out, ckpt).awaitTermination()
    assert sorted(r["seq"] for r in read_appended(spark, out).collect()) == [2, 3, 5]


def test_replays_hours_later_are_not_counted_again(spark, workdir):
    src = os.path.join(workdir, "src")
    write_batch(src, 0, [line(1, 0, "abcd", msg_no=1)])
    write_batch(src, 1, [line(2, 9000, "xyz", msg_no=2)])
    write_batch(src, 2, [line(3, 18000, "abcd", msg_no=1)])
    agg.run_first_arrivals(_stream(spark, src), f"{workdir}/firsts", f"{workdir}/c1").awaitTermination()
    firsts = read_appended(spark, f"{workdir}/firsts").collect()
    assert sorted(r["seq"] for r in firsts) == [1, 2]
    counts = agg.running_kmer_counts(agg.without_replays(_stream(spark, src)))
    agg.run_running_totals(counts, f"{workdir}/counts", f"{workdir}/c2").awaitTermination()
    assert {r["kmer"]: r["count"] for r in read_latest(spark, f"{workdir}/counts", ["kmer"]).collect()} == {"abc": 1, "bcd": 1, "xyz": 1}


def test_unusual_characters_survive_the_kmer_sink(spark, workdir):
    write_batch(f"{workdir}/src", 0, [line(1, 1, "\ufeffa\rb"), line(2, 2, "\u2028\u0085c\n")])
    kmer_batches.run_kmer_stream(_stream(spark, f"{workdir}/src"), f"{workdir}/out", f"{workdir}/c", show=lambda df: None).awaitTermination()
    kmers = {r["kmer"] for r in kmer_batches.read_batch_counts(spark, f"{workdir}/out").collect()}
    assert kmers == {"\ufeffa\r", "a\rb", "\u2028\u0085c", "\u0085c\n"}


def test_lines_too_short_for_kmers_give_statistics_only(spark, workdir):
    write_batch(f"{workdir}/src", 0, [line(1, 1, "ab")])
    kmer_batches.run_kmer_stream(_stream(spark, f"{workdir}/src"), f"{workdir}/out", f"{workdir}/c", show=lambda df: None).awaitTermination()
    assert kmer_batches.read_batch_counts(spark, f"{workdir}/out").count() == 0
    assert [tuple(r)[1:] for r in kmer_batches.read_batch_stats(spark, f"{workdir}/out").collect()] == [(1, 2, 0, 0)]


def random_lines(n, seconds):
    """Lines of made-up letters, dealt evenly over the first ``seconds``."""
    rng = random.Random(7)
    return [line(i, i * seconds / n, "".join(rng.choices("abcdefghij", k=60))) for i in range(n)]


def counted(rows):
    """K-mers per interval, counted without Spark."""
    counts = {}
    for _, at, _, _, _, value in rows:
        counts.setdefault(at.timestamp() // 10 * 10, Counter()).update(value[i : i + 3] for i in range(len(value) - 2))
    return counts


def stream_in_small_parts(spark, workdir, monkeypatch, rows):
    """Run the k-mer stream over ``rows`` with at most about 2,000 k-mers for a task."""
    monkeypatch.setattr(kmer_batches, "PART_KMERS", 2000)
    write_batch(f"{workdir}/src", 0, rows)
    kmer_batches.run_kmer_stream(_stream(spark, f"{workdir}/src"), f"{workdir}/out", f"{workdir}/c", show=lambda df: None).awaitTermination()
    return f"{workdir}/out"


def test_a_large_interval_is_counted_and_written_in_shares(spark, workdir, monkeypatch):
    rows = random_lines(500, 9)
    out = stream_in_small_parts(spark, workdir, monkeypatch, rows)
    folder, = glob.glob(f"{out}/lines/batch=0/attempt=0/batch_start=*")
    files = [open(file).read().splitlines() for file in glob.glob(f"{folder}/*.txt")]
    assert len(files) > 4 and max(map(len, files)) < 500
    (expected,) = counted(rows).values()
    assert sorted(text for file in files for text in file) == sorted(f"{kmer}: {n}" for kmer, n in expected.items())


def test_counts_are_read_back_in_parts_of_bounded_size(spark, workdir, monkeypatch):
    rows = random_lines(1200, 400)
    counts = kmer_batches.read_batch_counts(spark, stream_in_small_parts(spark, workdir, monkeypatch, rows))
    parts = counts.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in parts) < 3000
    got = {(r["s"], r["kmer"]): r["count"] for r in counts.withColumn("s", F.unix_seconds("batch_start")).collect()}
    assert got == {(start, kmer): n for start, kmers in counted(rows).items() for kmer, n in kmers.items()}


def test_statistics_count_a_kmer_of_several_shares_once(spark, workdir, monkeypatch):
    rows = random_lines(500, 19)
    stats = kmer_batches.read_batch_stats(spark, stream_in_small_parts(spark, workdir, monkeypatch, rows))
    got = {r["s"]: (r["kmers"], r["distinct_kmers"]) for r in stats.withColumn("s", F.unix_seconds("batch_start")).collect()}
    assert got == {start: (sum(kmers.values()), len(kmers)) for start, kmers in counted(rows).items()}


def test_preview_pairs_are_counts_of_their_batch(spark, sf001):
    counts = {(r["batch_start"], r["kmer"]): r["count"] for r in stream_jobs.kmer_stream_job(spark, sf001).collect()}
    shown = stream_jobs.stream_preview(spark, sf001).collect()
    assert all(counts[r["batch_start"], r["kmer"]] == r["count"] for r in shown)
    sizes, distinct = Counter(r["batch_start"] for r in shown), Counter(start for start, _ in counts)
    assert sizes == {start: min(10, n) for start, n in distinct.items()}


def test_send_time_windows_are_emitted_once_final(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    rows = [
        line(1, 10, "abc", sent_offset=5),
        line(2, 30, "abcd", sender="feeder-02", sent_offset=1),
        # sent in the first minute but received 12 minutes later: too late
        line(3, 12 * 60, "late", sent_offset=12 * 60 - 20),
        # much later traffic moves the watermark past the first windows
        line(4, 3600, "zz"),
    ]
    for i, r in enumerate(rows):
        write_batch(src, i, [r])
    agg.run_final_windows(_stream(spark, src), agg.sender_window_counts, "sent_at", "20 minutes", out, ckpt).awaitTermination()
    emitted = {(r["sender"], r["lines"], r["chars"]) for r in spark.read.parquet(out).collect()}
    assert emitted == {("feeder-01", 1, 3), ("feeder-02", 1, 4)}
    batch = spark.createDataFrame(rows, SOCKET_LINES_SCHEMA)
    final = {(r["sender"], r["lines"], r["chars"]) for r in agg.sender_window_counts(batch).collect()}
    assert emitted < final


@pytest.mark.parametrize("sessions_of", [agg.sender_sessions, lambda df: agg.sender_sessions_sliced(df, slice_seconds=60)])
def test_sessions_split_on_thirty_seconds_of_silence(spark, sessions_of):
    rows = [line(1, 0, "ab"), line(2, 29.9, "abc"), line(3, 59.9, "a"), line(4, 200, "abcd"), line(5, 5, "x", sender="feeder-02")]
    sessions = sessions_of(spark.createDataFrame(rows, SOCKET_LINES_SCHEMA)).orderBy("sender", "session_start").collect()
    got = [(r["sender"], (r["session_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), r["lines"], r["chars"]) for r in sessions]
    assert got == [("feeder-01", 0.0, 2, 5), ("feeder-01", 59.9, 1, 1), ("feeder-01", 200.0, 1, 4), ("feeder-02", 5.0, 1, 1)]
    ends = [(r["session_end"] - r["session_start"]).total_seconds() for r in sessions]
    assert ends == [59.9, 30.0, 30.0, 30.0]


@pytest.mark.parametrize("slice_seconds", [7, 60, 3600])
def test_sliced_sessions_equal_plain_sessions(spark, data_root, slice_seconds):
    lines = spark.read.parquet(f"{data_root}/odd/socket_lines.parquet")
    plain = sorted(map(tuple, agg.sender_sessions(lines).collect()))
    sliced = sorted(map(tuple, agg.sender_sessions_sliced(lines, slice_seconds=slice_seconds).collect()))
    assert sliced == plain


def test_sliced_sessions_chain_across_many_slices(spark):
    # one continuous burst, a line every 10 s for 5 minutes, crosses many 7-second slices
    rows = [line(i + 1, 10 * i, "abc") for i in range(31)] + [line(100, 400, "x")]
    got = agg.sender_sessions_sliced(spark.createDataFrame(rows, SOCKET_LINES_SCHEMA), slice_seconds=7).collect()
    assert sorted((r["lines"], r["chars"]) for r in got) == [(1, 1), (31, 93)]


def test_a_retried_batch_is_read_once(spark, workdir):
    rows = spark.createDataFrame([("x", 1)], "k string, v int")
    # an attempt that ended early wrote only part of the rows
    rows.withColumn("v", F.lit(0)).write.parquet(new_attempt(spark, workdir, 0))
    rows.write.parquet(new_attempt(spark, workdir, 0))
    rows.write.parquet(new_attempt(spark, workdir, 1))
    got = last_attempts(spark.read.parquet(workdir)).collect()
    assert sorted((r["batch"], r["k"], r["v"]) for r in got) == [(0, "x", 1), (1, "x", 1)]


def test_rows_of_a_large_batch_are_not_gathered(spark, workdir):
    spark.range(1000).write.parquet(new_attempt(spark, workdir, 0))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the table were too large to be sent around
    try:
        rows = last_attempts(spark.read.parquet(workdir))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 1000
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_send_time_kmer_windows_resume_without_double_counting(spark, workdir):
    src, out, ckpt = (os.path.join(workdir, p) for p in ("src", "out", "ckpt"))
    rows = [
        line(1, 10, "abcd"),
        line(2, 20, "bcd"),
        line(3, 70, "xyz"),
        line(4, 3000, "late traffic"),
        line(5, 6000, "more"),
    ]
    for i, r in enumerate(rows[:2]):
        write_batch(src, i, [r])
    run = lambda: agg.run_final_windows(
        _stream(spark, src), agg.send_time_kmer_counts, "sent_at", "20 minutes", out, ckpt
    ).awaitTermination()
    run()
    for i, r in enumerate(rows[2:], start=2):
        write_batch(src, i, [r])
    run()
    run()  # nothing new: a restart emits nothing again
    emitted = sorted((r["window_start"], r["kmer"], r["count"]) for r in spark.read.parquet(out).collect())
    batch = spark.createDataFrame(rows, SOCKET_LINES_SCHEMA)
    final = sorted((r["window_start"], r["kmer"], r["count"]) for r in agg.send_time_kmer_counts(batch).collect())
    assert len(emitted) == len(set(emitted))
    assert set(emitted) <= set(final)
    # the first two windows closed, with bcd counted from both lines
    assert ("bcd", 2) in {(k, c) for _, k, c in emitted}


def test_batch_folders_keep_odd_kmers_and_are_written_once(spark, workdir):
    at = dt.datetime(2026, 3, 29, 0, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(at, "\ufeffab", 2), (at, "a: ", 1), (at, "\n: ", 3), (at, "1\r\n", 10), (at, "😀éx", 1), (at + dt.timedelta(seconds=10), "abc", 1)]
    counts = spark.createDataFrame(rows, "batch_start timestamp, kmer string, count long")
    path = f"{workdir}/folders"
    batch_folders.write_batch_folders(counts.where("count > 1"), path)
    batch_folders.write_batch_folders(counts.where("count > 1"), path)
    folders = [name for name in os.listdir(path) if not name.startswith((".", "_"))]
    assert folders == ["batch_start=20260329T005950Z"]
    files = [name for name in os.listdir(f"{path}/{folders[0]}") if not name.startswith((".", "_"))]
    with open(f"{path}/{folders[0]}/{files[0]}", "rb") as text:
        assert sorted(text.read()) == sorted("\ufeffab: 2\n\n: : 3\n1\r\n: 10\n".encode())
    batch_folders.write_batch_folders(counts.where("kmer = 'abc'"), path)
    found = {tuple(r) for r in batch_folders.read_batch_folders(spark, path).collect()}
    assert found == {(folders[0], "\ufeffab: 2"), (folders[0], "\n: : 3"), (folders[0], "1\r\n: 10"), ("batch_start=20260329T010000Z", "abc: 1")}


def export_row(index, track, genre, popularity="50"):
    """A made-up export row."""
    return (index, track, "Ann", "Album", f"Song {index}", popularity, "1000", "True", *["0.5"] * 5, "1", *["0.5"] * 6, genre)


def test_live_catalog_does_not_depend_on_order_or_batches(spark, workdir):
    from strandline.plans.stream_jobs import TRACK_CATALOG_SCHEMA
    from strandline.streaming.track_listings import LISTING, newest_listings

    rows = [export_row(1, "t1", "pop"), export_row(5, "t1", " POP "), export_row(9, "t1", "pop", "250"), export_row(3, "t1", "rock"),
            export_row(2, "t2", None), export_row(4, "t2", None), export_row(6, None, "pop"), (7, "t1", *[None] * 18, "pop"), export_row(5, "t1", " POP ")]
    want = [("t1", "pop", 5), ("t1", "rock", 3), ("t2", None, 4)]
    for nth, parts in enumerate([[rows], [rows[::-1][:4], rows[::-1][4:]], [[r] for r in rows[3:] + rows[:3]]]):
        src, out, ckpt = (f"{workdir}/{nth}/{name}" for name in ("src", "out", "ckpt"))
        for i, part in enumerate(parts):
            spark.createDataFrame(part, TRACK_CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
            if i % 3 != 1:  # some runs find several new files
                stream = table_stream(spark, src, TRACK_CATALOG_SCHEMA, max_files_per_trigger=1)
                agg.run_running_totals(newest_listings(stream), out, ckpt).awaitTermination()
        agg.run_running_totals(newest_listings(table_stream(spark, src, TRACK_CATALOG_SCHEMA)), out, ckpt).awaitTermination()
        found = read_latest(spark, out, LISTING).collect()
        assert sorted(((r.track_id, r.track_genre, r.row_index) for r in found), key=str) == want
