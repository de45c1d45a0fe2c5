"""Sanitise texts by how much their terms reveal about protected values.

E-mail addresses, IP addresses, card and phone numbers are protected values.  A term in a
document with a protected value may give it away: over the corpus, the pointwise mutual
information of term and value is compared with the value's own information content.  A
term that discloses too large a share of it is generalised to its kind of word, one that
discloses nearly all of it is removed, wherever in the corpus it stands.

Equal documents count once, so a copy is no evidence.  A few common documents may be chance,
which lowers the disclosure.  Where a value is rare, the other protected values that a term
goes with add to the evidence, and so does a term that looks like a name or is part of an
e-mail address.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.personal_data import KINDS, personal_spans
from strandline.session import bound_text_batches, read_table, scratch_path

WORD = re.compile(r"\w+")
WITHIN_SENTENCE = re.compile(r"[\w,;:(] ")
ADDRESS_PART = re.compile(r"[^\W\d_]{3,}")
SPARK_SEED = 42
BROADCAST_TERMS = 1 << 22
SPANS = "array<struct<kind: string, start: int, stop: int>>"
SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
FOUND = "struct<values: array<string>, terms: array<struct<term: string, named: int>>>"
FOUND_TYPE = pa.struct([("values", pa.list_(pa.string())), ("terms", pa.list_(pa.struct([("term", pa.string()), ("named", pa.int32())])))])


def without_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with blanks in place of the spans, so that all else keeps its position."""
    parts, done = [], 0
    for start, stop in sorted((a, b) for _, a, b in spans):
        if stop > done:
            parts += text[done : max(done, start)], " " * (stop - max(done, start))
            done = stop
    return "".join([*parts, text[done:]])


def name_like(text: str) -> set[str]:
    """Words in lower case that are capitalised within a sentence and never written small."""
    names, small = set(), set()
    for found in WORD.finditer(text):
        word, start = found[0], found.start()
        if not word[0].isupper():
            small.add(word)
        elif not word.isupper() and start > 1 and WITHIN_SENTENCE.match(text, start - 2):
            names.add(word.lower())
    return names - small


def protected_values(text: str) -> dict | None:
    """The distinct protected values of a text and its other words; None if it has no such value.

    ``named`` is 1 for words that look like names or are part of an e-mail address in the text.
    """
    spans = personal_spans(text)
    if not spans:
        return None
    values = {text[a:b].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[a:b]) for kind, a, b in spans}
    rest = without_spans(text, spans)
    named = name_like(rest).union(*(ADDRESS_PART.findall(value.partition("@")[0]) for value in values))
    terms = sorted({word.lower() for word in WORD.findall(rest)})
    return {"values": sorted(values), "terms": [{"term": term, "named": int(term in named)} for term in terms]}


def _protected(texts: pa.Array) -> pa.Array:
    return pa.array([protected_values(text.as_py() or "") for text in texts], FOUND_TYPE)


def disclosing_terms(texts: DataFrame, generalise: float = 0.5, remove: float = 0.8) -> DataFrame:
    """``(term, action)`` for the terms that reveal a protected value in the column ``text``.

    A term's disclosure is ``log(p(term | value) / p(term)) / -log p(value)``, for the value
    that it discloses most, times ``1 - 2 ** -evidence``.  The evidence is the number of
    documents with both, and a share of the term's documents with other protected values.
    That share is how much more often than by chance the term's documents hold such values.
    """
    spark = texts.sparkSession
    bound_text_batches(spark)
    path = scratch_path(spark, "protected-values")
    (
        texts.select(F.xxhash64("text").alias("key"), F.arrow_udf(_protected, FOUND)("text").alias("found"))
        .where(F.col("found").isNotNull())
        .groupBy("key").agg(F.count("*").alias("copies"), F.first("found").alias("found"))
        .write.parquet(path)
    )
    holders = spark.read.parquet(path)
    held = holders.select("key", "copies", F.explode("found.values").alias("value"))
    # values with the same figures are judged as one: those of the same documents, and those of any single document
    values = held.groupBy("value").agg(
        F.count("*").alias("contexts"), F.sum("copies").alias("occurrences"),
        F.when(F.count("*") > 1, F.bit_xor("key")).otherwise(0).alias("entity"),
    )
    entities = held.select("key", "value").join(values, "value").drop("value").distinct()
    together = (
        entities.join(holders, "key")
        .select("entity", "contexts", "occurrences", F.inline("found.terms"))
        .groupBy("entity", "contexts", "occurrences", "term")
        .agg(F.least("contexts", F.count("*")).alias("together"), F.max("named").alias("named"))
    )
    pooled = (
        holders.select("copies", F.inline("found.terms"))
        .groupBy("term").agg(F.count("*").alias("holders"), F.sum("copies").alias("held"))
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    spread = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    count = max(2, texts.count())
    total = math.log(count)
    by_chance = (holders.agg(F.sum("copies")).first()[0] or 0) / count
    information = total - F.log("occurrences")
    # one more text than seen, as a rare term is likely to occur elsewhere too
    shared = F.log(F.col("together") / F.col("contexts")) - F.log((F.col("texts") + 1) / (count + 1))
    # two more texts without a value, as the share of a few texts says little
    excess = F.greatest(F.lit(0.0), F.col("held") / (F.col("texts") + 2) - by_chance)
    evidence = F.col("together") + excess * (F.col("holders") - F.col("together") + F.col("named"))
    disclosure = (1 - F.pow(F.lit(2.0), -evidence)) * shared / information
    return (
        together.join(pooled.join(spread, "term"), "term")
        .groupBy("term").agg(F.max(F.when(information > 0, disclosure)).alias("disclosure"))
        .where(F.col("disclosure") >= generalise)
        .select("term", F.when(F.col("disclosure") >= remove, "removed").otherwise("general").alias("action"))
    )


def general_kind(word: str) -> str:
    """What a disclosing term is generalised to, by its form where it stands."""
    if any(map(str.isdigit, word)):
        return "number" if word.isdigit() else "code"
    return "name" if word[0].isupper() else "word"


def sanitised_spans(text: str, hashes: np.ndarray, removed: np.ndarray) -> list[dict]:
    """The protected values of a text, then its words whose hashes are among ``hashes`` (ascending)."""
    spans = personal_spans(text)
    if len(hashes):
        rest = without_spans(text, spans) if spans else text
        words = list({word.lower() for word in WORD.findall(rest)})
        wanted = word_hashes(words)
        place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        gone = {words[i]: removed[place[i]] for i in np.flatnonzero(hashes[place] == wanted)}
        if gone:
            terms = [(m, gone[m[0].lower()]) for m in WORD.finditer(rest) if m[0].lower() in gone]
            spans = spans + sorted(("removed" if away else general_kind(m[0]), *m.span()) for m, away in terms)
    return [dict(zip(("kind", "start", "stop"), span)) for span in spans]


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of words as Spark's ``xxhash64`` gives them."""
    return np.fromiter((xxhash.xxh64_intdigest(word, SPARK_SEED) for word in words), np.uint64, len(words)).view(np.int64)


def _hashes_of_text(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts:
        text = text.as_py() or ""
        found.append(word_hashes(list({word.lower() for word in WORD.findall(without_spans(text, personal_spans(text)))})))
    return pa.array(found, pa.list_(pa.int64()))


def _spans_with_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
    found = []
    for text, terms in zip(texts, hits):
        terms = sorted((term["hash"], term["removed"]) for term in terms.as_py() or ())
        hashes, removed = (np.array([term[i] for term in terms], kind) for i, kind in enumerate((np.int64, bool)))
        found.append(sanitised_spans(text.as_py() or "", hashes, removed))
    return pa.array(found, SPANS_TYPE)


def with_spans(texts: DataFrame, actions: DataFrame, most: int = BROADCAST_TERMS) -> DataFrame:
    """``texts`` with the column ``spans``: protected values and the terms of ``actions`` in the column ``text``.

    Up to ``most`` terms go to the executors as sorted hashes, 9 bytes each.  More terms stay
    distributed, and are joined with the distinct words of each text.
    """
    path = scratch_path(texts.sparkSession, "disclosing-terms")
    actions.select(F.xxhash64("term").alias("hash"), (F.col("action") == "removed").alias("removed")).write.parquet(path)
    terms = texts.sparkSession.read.parquet(path)
    if terms.count() <= most:
        table = terms.toArrow().sort_by("hash")
        hashes, removed = table["hash"].to_numpy(), table["removed"].to_numpy()

        def spans(column: pa.Array) -> pa.Array:
            return pa.array([sanitised_spans(text.as_py() or "", hashes, removed) for text in column], SPANS_TYPE)

        return texts.withColumn("spans", F.arrow_udf(spans, SPANS)("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    hits = (
        keyed.select("key", F.explode(F.arrow_udf(_hashes_of_text, "array<long>")("text")).alias("hash"))
        .join(terms, "hash")
        .groupBy("key").agg(F.collect_set(F.struct("hash", "removed")).alias("hits"))
    )
    return keyed.join(hits, "key", "left").withColumn("spans", F.arrow_udf(_spans_with_hits, SPANS)("text", "hits")).drop("key", "hits")


def private_spans(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, **limits: float) -> DataFrame:
    """``(row, spans)`` for each document: its columns ``keep`` (by default all) and what to sanitise.

    ``spans`` lists ``(kind, start, stop)`` in code points: protected values by kind and
    start, then terms to generalise (``code``, ``name``, ``number``, ``word``) and to remove
    (``removed``).  Null texts
    are empty.  Equal texts get equal spans.  ``limits`` are those of ``disclosing_terms``.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in keep or docs.columns))
    texts = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    return with_spans(texts, disclosing_terms(texts.select("text"), **limits)).drop("text")


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind, or by nothing where a term is removed."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if span["stop"] > done:
            parts.append(text[done : max(done, span["start"])])
            if span["start"] >= done and span["kind"] != "removed":
                parts.append(f"[{span['kind'].upper()}]")
            done = span["stop"]
    return "".join([*parts, text[done:]])


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([t if t is None or not s else redacted(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def sanitised(docs: DataFrame, text_col: str = "text", **limits: float) -> DataFrame:
    """``docs`` with protected values and the terms that disclose them taken out of the text."""
    found = private_spans(docs, text_col, **limits)
    redact = F.arrow_udf(_redacted, "string")
    return found.select(*(
        (redact(F.col("row")[name], "spans") if name == text_col else F.col("row")[name]).alias(name)
        for name in docs.columns
    ))


def private_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that would disclose it."""
    found = private_spans(read_table(spark, base_dir, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kinds(*KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *counts,
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
