"""Score texts for toxicity with a linear classifier trained by weak supervision.

1. Words and word beginnings that labelled toxic texts prefer form a lexicon.  It is dealt
   out to several lexicon voters; one more votes against texts without any lexicon word.
   Pattern voters look for shouting, calls, masked words, and a lexicon word thrown at the
   reader.
2. A generative label model estimates from the votes on all texts how accurate and how
   correlated the voters are, which gives every text a chance to be toxic.
3. A logistic regression on the lexicon's counts is trained on these chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandline.llm.label_model import fit_label_model, posterior
from strandline.session import bound_text_batches, read_table, scratch_path

WORD = r"[\p{L}\p{N}_]+"
PYTHON_WORD = re.compile(r"\w+")
#: Forms that rude texts take in any language: shouting, calls, masked words.  Each begins with
#: a few plain characters, which makes the search fast.
PATTERNS = [
    re.compile(r"[A-Z]{4,} [A-Z]{4,} [A-Z]{4,}"),
    re.compile(r"!!!"),
    re.compile(r"[*#@$%]{2}(?<=[^\W\d_]..)[*#@$%]*[^\W\d_]"),
]
#: Words for the reader in English, German, French and Spanish.
READER = frozenset("you your du dich dein ihr tu toi vous ton tú te ti usted".split())
STEMS = (4, 5, 6, 7)
LEXICON_VOTERS = 12
VOTERS = LEXICON_VOTERS + 1 + len(PATTERNS) + 1
TOXIC = 0.7
HITS = "struct<terms: array<int>, counts: array<int>, votes: int>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the coefficients of its counts; ``score`` gives a column."""

    lexicon: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Chance that ``text`` is toxic, between 0 and 1; null texts count as empty."""
        hits = lexicon_hits(self.lexicon)(text)
        if not self.lexicon:
            return F.lit(1 / (1 + np.exp(-self.intercept)))
        weights = F.array(*map(F.lit, self.coefficients))
        parts = F.zip_with(hits["terms"], hits["counts"], lambda t, n: F.element_at(weights, t + 1) * F.log1p(n))
        return 1 / (1 + F.exp(-F.aggregate(parts, F.lit(self.intercept), lambda total, part: total + part)))


def lexicon_hits(lexicon: tuple[str, ...]) -> Callable[[Column], Column]:
    """A function of a text column: which lexicon terms occur how often, and the voters' votes as bits."""
    places = {term: i for i, term in enumerate(lexicon)}
    heads = {term.rstrip("*")[: STEMS[0]] for term in lexicon}
    kind = pa.struct([("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("votes", pa.int32())])

    def found(text: str) -> dict:
        counts: Counter[int] = Counter()
        rude = set()
        words = PYTHON_WORD.findall(text.lower())
        for word, times in Counter(words).items():
            if word[: STEMS[0]] not in heads:  # as for nearly all words
                continue
            for term in (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)):
                if term in places:
                    counts[places[term]] += times
                    rude.add(word)
        votes = 0
        for term in counts:
            votes |= 1 << term % LEXICON_VOTERS
        aimed = rude and any((a in rude and b in READER) or (a in READER and b in rude) for a, b in zip(words, words[1:]))
        for nth, vote in enumerate([not counts, *(pattern.search(text) for pattern in PATTERNS), aimed], LEXICON_VOTERS):
            votes |= bool(vote) << nth
        return {"terms": sorted(counts), "counts": [counts[t] for t in sorted(counts)], "votes": votes}

    def hits(texts: pa.Array) -> pa.Array:
        return pa.array([found(text.as_py() or "") for text in texts], kind)

    return F.arrow_udf(hits, HITS)


def toxic_lexicon(labelled: DataFrame, surprise: float = 4.0) -> tuple[str, ...]:
    """The words and word beginnings typical of toxic texts, most typical first, from ``(text, toxic)``.

    More than half of a term's texts must be toxic, and its log odds in toxic against other
    texts must exceed ``surprise`` standard errors.
    """
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return ()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    stems = F.flatten(F.transform(words, lambda w: F.array(*(F.when(F.length(w) > n, F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEMS))))
    in_toxic, in_clean = F.col("hits") + 0.5, F.col("texts") - F.col("hits") + 0.5
    odds = F.log(in_toxic / (toxic + 1 - in_toxic)) - F.log(in_clean / (clean + 1 - in_clean))
    rows = (
        labelled.select("toxic", F.explode(F.array_distinct(F.array_compact(F.concat(words, stems)))).alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("hits"), F.count("*").alias("texts"))
        .where("hits >= 3 and hits > texts / 2")
        .withColumn("surprise", odds / F.sqrt(1 / in_toxic + 1 / in_clean))
        .where(F.col("surprise") > surprise)
        .orderBy(F.desc("surprise"), "term")
    )
    return tuple(r.term for r in rows.collect())


def without_near_copies(texts: DataFrame, rounds: int = 4, alike: float = 0.5) -> DataFrame:
    """``texts`` with most near copies dropped, so that a copied text doesn't pass for many.

    In each round, texts whose word pairs have the same two smallest hashes are compared with
    the first of them; those that share at least ``alike`` of all their word pairs with it go.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    count = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.array_distinct(F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.hash(a, b)))

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform("pairs", lambda pair: F.xxhash64(pair, F.lit(seed))))

    keys = [f"key{i}" for i in range(2 * rounds)]
    rows = texts.withColumn("pairs", F.when(count > 0, pairs).otherwise(F.array(F.hash("text"))))
    rows = rows.withColumns({key: smallest(i) for i, key in enumerate(keys)})
    common = F.size(F.array_intersect("pairs", "first"))
    for i in range(rounds):
        group = Window.partitionBy(*keys[2 * i : 2 * i + 2]).orderBy(*keys, "text")
        rows = (
            rows.withColumns({"nth": F.row_number().over(group), "first": F.first("pairs").over(group)})
            .where((F.col("nth") == 1) | (common < alike * (F.size("pairs") + F.size("first") - common)))
            .drop("nth", "first")
        )
    return rows.drop("pairs", *keys)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    labelled_rows: int = 20_000, seed: int = 11,
) -> ToxicityModel:
    """Train on ``docs``, of which ``labels`` marks some as toxic (1) or not (0).

    The lexicon and the classifier are learned from a sample of about ``labelled_rows``
    labelled texts, drawn by a hash of the id; the label model covers the votes on all
    ``docs``.  Without any toxic or any clean label, all texts get one score.  An id with
    different labels is toxic.
    """
    spark = docs.sparkSession
    bound_text_batches(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    share = min(1.0, labelled_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000).groupBy("id").agg(F.max("toxic").alias("toxic"))
    path = scratch_path(spark, "labelled-texts")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id").select("text", "toxic").write.parquet(path)
    labelled = spark.read.parquet(path)
    path = scratch_path(spark, "distinct-texts")  # read twice
    without_near_copies(labelled).write.parquet(path)
    lexicon = toxic_lexicon(spark.read.parquet(path))
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not lexicon:
        return ToxicityModel((), (), float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))

    hits = lexicon_hits(lexicon)
    sides = np.where(np.arange(VOTERS) == LEXICON_VOTERS, -1, 1)

    def patterns(votes: list[int]) -> np.ndarray:
        return (np.array(votes)[:, None] >> np.arange(VOTERS) & 1) * sides

    path = scratch_path(spark, "lexicon-hits")
    labelled.select(hits(F.col("text")).alias("hits"), "toxic").write.parquet(path)
    sample = spark.read.parquet(path)
    seen = sample.groupBy("hits.votes").agg(F.avg("toxic"), F.count("*")).collect()
    votes, truth, times = patterns([r[0] for r in seen]), np.array([r[1] for r in seen]), np.array([r[2] for r in seen])
    right = np.where(votes > 0, truth[:, None], 1 - truth[:, None]) * (votes != 0)
    start = (times @ right + 1) / (times @ np.abs(votes) + 2)
    # at most one row for each of the 2 ** VOTERS patterns
    every = docs.select(hits(F.col(text_col))["votes"].alias("votes")).groupBy("votes").count().collect()
    accuracy, correlation = fit_label_model(patterns([r[0] for r in every]), np.array([r[1] for r in every]), start, rate)

    chances = posterior(votes, accuracy, correlation, rate)
    chance = spark.createDataFrame([(r[0], float(p)) for r, p in zip(seen, chances)], "votes int, chance double")
    counts = F.map_from_arrays("hits.terms", "hits.counts")
    dense = F.transform(F.sequence(F.lit(0), F.lit(len(lexicon) - 1)), lambda i: F.log1p(F.coalesce(F.try_element_at(counts, i), F.lit(0))))
    rows = sample.withColumn("votes", F.col("hits.votes")).join(F.broadcast(chance), "votes").select(array_to_vector(dense).alias("counts"), "chance")
    rows = VectorAssembler(inputCols=["counts"], outputCol="features").transform(rows)  # keeps only what isn't zero
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
                             F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight"))))
    training = rows.select("features", both.alias("b")).select("features", "b.*").persist()
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60, standardization=False).fit(training)
    training.unpersist()
    return ToxicityModel(lexicon, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from training."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    apart = held_out(F.col("doc_id"))
    model = fit_toxicity(docs.where(~apart), labels.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )
