"""Word and k-mer jobs over a text corpus and over stored line streams.

The named queries take ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet``: ``corpus_lines`` (file_path, line_no, value) for the corpus and
``socket_lines`` (seq, received_at, sender, msg_no, sent_at, value) for received lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.text import STOP_WORDS
from strandline.operators import assembly, search, spelling
from strandline.operators import kmers as kmer_ops
from strandline.operators import words as word_ops
from strandline.session import read_table, scratch_path, spread
from strandline.sources.text import pair_line, read_lines, write_lines


def run_word_count_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_path: str,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Count words of all given text files and write ``('word', count)`` lines.

    The lines are written most frequent first (ties by word); the job fails instead of
    overwriting an existing ``output_path``.  Returns the sorted counts.
    """
    lines = spread(read_lines(spark, input_paths))
    counts = word_ops.word_counts(lines, stop_words=stop_words)
    write_lines(counts, pair_line("word"), output_path)
    return counts


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "corpus_lines"))


def received_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "socket_lines"))


def corpus_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted word counts of the whole corpus (the counting step of the word-count job)."""
    return word_ops.word_counts(corpus(spark, base_dir).select("value"))


def token_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept word with its file, line and 1-based position among the line's tokens."""
    return word_ops.word_occurrences(corpus(spark, base_dir))


def corpus_kmer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of overlapping 3-character substrings of all corpus lines."""
    return kmer_ops.count_kmers(corpus(spark, base_dir).select("value"), 3)


def word_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of adjacent kept-word pairs within a line."""
    return word_ops.word_bigrams(corpus(spark, base_dir).select("value"))


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent kept words of each file."""
    return word_ops.top_words_per_group(corpus(spark, base_dir), "file_path", 10)


def word_file_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept word: number of files containing it and total occurrences."""
    return word_ops.word_file_frequency(corpus(spark, base_dir), "file_path")


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct kept words per file, plus a NULL-file row for the corpus."""
    return word_ops.approx_distinct_words(corpus(spark, base_dir), "file_path")


def frequent_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all kept tokens, with their counts."""
    return word_ops.frequent_words(corpus(spark, base_dir).select("value"), 0.001)


def long_kmer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census of all 21-mers of received lines, replays included."""
    return kmer_ops.count_kmers(received_lines(spark, base_dir).select("value"), 21)


def kmer_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The longest unbranched sequences of all 21-mers of received lines."""
    return assembly.assembled(long_kmer_counts(spark, base_dir), 21)


def sender_kmer_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders that have 21-mers in common, and how many."""
    return kmer_ops.kmer_overlap(received_lines(spark, base_dir), 21)


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept word with its files and weights, stored for lookups and read back."""
    path = scratch_path(spark, "search-index")
    search.write_index(search.word_weights(corpus(spark, base_dir)), path)
    return search.read_index(spark, path)


def spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each kept word the most frequent word one letter away, if it is the more frequent one."""
    return spelling.suggestions(word_ops.count_words(word_ops.explode_words(corpus(spark, base_dir))))


def kmer_count_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct 3-mers of the received lines occur exactly m times."""
    counts = kmer_ops.count_kmers(received_lines(spark, base_dir).select("value"), 3)
    return kmer_ops.kmer_spectrum(counts)


def frequent_long_kmers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """21-mers making up at least 0.01% of all 21-mers (adapters, poly-A runs)."""
    return kmer_ops.frequent_kmers(received_lines(spark, base_dir).select("value"), 21, 0.0001)


def sender_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender: lines, stamped lines, late (> 60 s) and ahead-of-arrival lines, max delay."""
    lines = read_table(spark, base_dir, "socket_lines")
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return lines.groupBy("sender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sent_at").alias("stamped"),
        F.count_if(delay > 60).alias("late_lines"),
        F.count_if(F.col("sent_at") > F.col("received_at")).alias("ahead_lines"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )
