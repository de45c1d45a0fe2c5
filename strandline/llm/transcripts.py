"""Recover the turns of raw chat transcripts with a hidden Markov model.

Each line of a transcript is described by its speaker marker and its form.  The hidden
states say whose line it is and whether it opens a turn; the most likely path through them
(Viterbi) gives the turns, also where markers are missing.  The model's probabilities are
learned from the transcripts by re-estimating them from the best paths.

Long transcripts are cut into blocks.  A block is summed up in a small matrix with the
best path from any state before it to any state at its end; chaining these fixes the
states at the cuts, after which all blocks are decoded independently and exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.session import scratch_path

ROLES = ("system", "user", "assistant")
#: Words before a colon or angle bracket that name a speaker.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "you", "q", "question", "customer"),
    "assistant": ("assistant", "ai", "bot", "a", "answer", "agent", "model"),
}
MARKER = r"^\s*[*#\[<|]*\s*({})\s*[*\]>|]*\s*[:>]\s*[*]*\s*"
FORMS = 6  # question, short, long; each at the start of a transcript's paragraph or not
STATES = 2 * len(ROLES)  # the opening line of a role's turn, then its further lines
BLOCK_LINES = 2000


def line_signals(text: Column, after_blank: Column) -> Column:
    """One number for a line's marker (0 for none) and its form."""
    lower = F.lower(text)
    marker = F.lit(0)
    for i, role in enumerate(ROLES):
        marker = F.when(lower.rlike(MARKER.format("|".join(MARKERS[role]))), i + 1).otherwise(marker)
    form = F.when(F.rtrim(text).endswith("?"), 0).when(F.length(text) < 80, 1).otherwise(2)
    return F.coalesce(marker * FORMS + form * 2 + after_blank.cast("int"), F.lit(2)).cast("int")


class TurnModel:
    """Log probabilities of first states, transitions and signals."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, signals: np.ndarray):
        self.first, self.moves, self.signals = (np.log(p / p.sum(axis=-1, keepdims=True)) for p in (first, moves, signals))

    @staticmethod
    def guess() -> TurnModel:
        """Markers mostly tell the truth, speakers take turns, and turns have a few lines."""
        opens, goes_on = np.eye(len(ROLES)), slice(len(ROLES), None)
        first = np.concatenate([[0.2, 0.7, 0.1], np.full(3, 1e-4)])
        turn = np.array([[0.01, 0.9, 0.09], [0.01, 0.09, 0.9], [0.01, 0.9, 0.09]])
        moves = np.concatenate([np.tile(turn * 0.4, (2, 1)), np.tile(opens * 0.6, (2, 1))], axis=1) + 1e-6
        signals = np.full((STATES, len(ROLES) + 1, FORMS), 1.0)
        signals[: len(ROLES), 1:] += opens[:, :, None] * 200
        signals[: len(ROLES), 0] = 20
        signals[goes_on, 0] = 200
        return TurnModel(first, moves, signals.reshape(STATES, -1))

    def summary(self, signals: np.ndarray, opening: bool) -> np.ndarray:
        """Best log probability from each state before a block to each state at its end."""
        best = np.tile(self.first, (STATES, 1)) if opening else self.moves
        best = best + self.signals[:, signals[0]]
        for signal in signals[1:]:
            best = (best[:, :, None] + self.moves).max(axis=1) + self.signals[:, signal]
        return best

    def path(self, signals: np.ndarray, before: int | None, last: int | None) -> np.ndarray:
        """The most likely states of a block, given those just before it and at its end."""
        best = (self.first if before is None else self.moves[before]) + self.signals[:, signals[0]]
        back = np.zeros((len(signals), STATES), np.int64)
        for i, signal in enumerate(signals[1:], 1):
            steps = best[:, None] + self.moves
            back[i] = steps.argmax(axis=0)
            best = steps.max(axis=0) + self.signals[:, signal]
        states = np.zeros(len(signals), np.int64)
        states[-1] = best.argmax() if last is None else last
        for i in range(len(signals) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def _decoded(blocks: DataFrame, model: TurnModel) -> DataFrame:
    """``blocks`` of ``(conversation, block, signals)`` with the best ``states`` of their lines."""
    def summaries(block: pa.Array, signals: pa.Array) -> pa.Array:
        return pa.array([model.summary(np.array(s), b == 0).ravel() for b, s in zip(block.to_pylist(), signals.to_pylist())], pa.list_(pa.float64()))

    def cuts(chains: pa.Array) -> pa.Array:
        out = []
        for chain in chains.to_pylist():
            best, back = np.zeros(STATES), []
            for link in chain:
                steps = best[:, None] + np.array(link["summary"]).reshape(STATES, STATES)
                back.append(steps.argmax(axis=0))
                best = steps.max(axis=0)
            ends = [int(best.argmax())]
            for step in reversed(back[1:]):
                ends.append(int(step[ends[-1]]))
            ends.reverse()
            out.append([{"block": link["block"], "before": b, "last": e} for link, b, e in zip(chain, [None, *ends], ends)])
        return pa.array(out, pa.list_(pa.struct([("block", pa.int64()), ("before", pa.int32()), ("last", pa.int32())])))

    def paths(signals: pa.Array, before: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(signals.to_pylist(), before.to_pylist(), last.to_pylist())
        return pa.array([model.path(np.array(s), b, e) for s, b, e in rows], pa.list_(pa.int32()))

    long_ = (
        blocks.join(blocks.where("block > 0").select("conversation").distinct(), "conversation", "left_semi")
        .select("conversation", F.struct("block", F.arrow_udf(summaries, "array<double>")("block", "signals").alias("summary")).alias("link"))
        .groupBy("conversation").agg(F.array_sort(F.collect_list("link")).alias("chain"))
        .select("conversation", F.inline(F.arrow_udf(cuts, "array<struct<block: long, before: int, last: int>>")("chain")))
    )
    return blocks.join(long_, ["conversation", "block"], "left").withColumn(
        "states", F.arrow_udf(paths, "array<int>")("signals", "before", "last")
    )


def _counted(decoded: DataFrame) -> TurnModel:
    """The model that the best paths suggest; one is added to every count."""
    steps = F.arrays_zip("states", "signals", F.concat(F.array(F.lit(None).cast("int")), F.slice("states", 1, F.size("states") - 1)).alias("earlier"))
    rows = (
        decoded.select("block", F.posexplode(steps).alias("place", "s"))
        .select((F.col("block") + F.col("place") == 0).alias("opening"), F.col("s.states").alias("state"), F.col("s.signals").alias("signal"), F.col("s.earlier").alias("earlier"))
        .groupBy("opening", "state", "signal", "earlier").count()
    )
    first, moves, signals = np.ones(STATES), np.ones((STATES, STATES)), np.ones((STATES, (len(ROLES) + 1) * FORMS))
    for opening, state, signal, earlier, count in rows.collect():  # at most one row per combination
        signals[state, signal] += count
        if opening:
            first[state] += count
        elif earlier is not None:
            moves[earlier, state] += count
    return TurnModel(first, moves, signals)


def chat_turns(
    lines: DataFrame, conversation_col: str = "conversation", place_col: str = "place", text_col: str = "line", rounds: int = 2
) -> DataFrame:
    """``(conversation, first_line, role, content, rendered)``: the turns of each transcript.

    ``lines`` has one row per transcript line; ``place`` counts a transcript's lines from 0.
    Markers are taken off the content.  ``rendered`` is the turn in canonical form.  Null
    lines are blank; blank lines stay within a turn, as empty ones, but not at its ends;
    repeated rows count once.
    Rows without a conversation or place are left out.
    """
    spark = lines.sparkSession
    rows = lines.select(
        F.col(conversation_col).alias("conversation"), F.col(place_col).cast("long").alias("place"), F.coalesce(text_col, F.lit("")).alias("line")
    ).where("conversation is not null and place is not null")
    rows = rows.groupBy("conversation", "place").agg(F.min("line").alias("line")).withColumn("block", F.floor(F.col("place") / BLOCK_LINES))
    path = scratch_path(spark, "transcript-blocks")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("place", "line"))), lambda p, nth: p.withField("nth", nth))
    blocks = rows.groupBy("conversation", "block").agg(parts.alias("parts"))
    written = F.filter("parts", lambda p: F.trim(p["line"]) != "")
    blocks = blocks.withColumn("blanks", F.transform(F.filter("parts", lambda p: F.trim(p["line"]) == ""), lambda p: p["place"]))
    blocks = blocks.withColumn("written", written)
    signals = F.transform("written", lambda p: line_signals(p["line"], F.array_contains("blanks", p["place"] - 1)))
    blocks.select("conversation", "block", F.size("parts").alias("lines"), "written", signals.alias("signals")).write.parquet(path)
    sizes = spark.read.parquet(path).select("conversation", "block", "lines")
    blocks = spark.read.parquet(path).where(F.size("written") > 0).drop("lines")

    model = TurnModel.guess()
    for _ in range(rounds):
        model = _counted(_decoded(blocks.select("conversation", "block", "signals"), model))
    decoded = _decoded(blocks, model)

    opens = len(ROLES)
    lines = decoded.select("conversation", "block", F.inline(F.arrays_zip("written", "states"))).select(
        "conversation", "block", "written.*", "states"
    )
    opened = F.when(F.col("states") < opens, F.col("place"))
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy("conversation", "block").agg(F.max(opened).alias("opened"), F.min("place").alias("least"))
    carried = carried.select("conversation", "block", F.coalesce(F.max("opened").over(earlier), F.min("least").over(earlier), "least").alias("carried"))
    before = sizes.select("conversation", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conversation", "block").orderBy("place")
    every = "|".join(name for names in MARKERS.values() for name in names)
    # a line starts as many lines below the one before it as in the transcript, blank ones included
    down = F.col("parts")
    content = F.array_join(F.transform(down, lambda p, i: F.concat(
        F.when(i > 0, F.repeat(F.lit("\n"), (p["at"] - F.get(down, i - 1)["at"]).cast("int"))).otherwise(""), p["line"])), "")
    return (
        lines.join(carried, ["conversation", "block"]).join(before, ["conversation", "block"])
        .withColumn("first_line", F.coalesce(F.max(opened).over(within), "carried"))
        .groupBy("conversation", "first_line")
        .agg(F.element_at(F.array(*map(F.lit, ROLES)), F.min(F.col("states") % opens) + 1).alias("role"),
             F.array_sort(F.collect_list(F.struct((F.col("before") + F.col("nth")).alias("at"), "line"))).alias("parts"))
        .withColumn("content", F.regexp_replace(content, "(?i)" + MARKER.format(every), ""))
        .withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n<|end|>")))
        .drop("parts")
    )
