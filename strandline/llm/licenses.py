"""Find licence texts and notices by comparing stretches of words with licence templates.

Text is reduced to lower-case words, so line breaks, case and punctuation don't matter.  A
stretch of a template's length is compared with it by the Dice coefficient of their distinct
word pairs.  Two things keep this cheap:

* To reach the limit, two sets must be alike in size and share a known part of the template's
  pairs.  So a match holds at least one of any few of them; those with the longest words,
  which are rare in other texts, are looked up.
* Where such a pair stands in a document tells where the stretch would have to begin.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.license_texts import TEMPLATES
from strandline.session import read_table

WORD = r"[\p{L}\p{N}]+"
#: A match is compared with this many others before and after it, to keep the best of overlapping ones.
NEIGHBOURS = 16


def template_pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


def telling_pairs(pairs: list[tuple[str, str]], reach: float) -> set[tuple[str, str]]:
    """Pairs of which every text that is alike enough holds at least one."""
    distinct = sorted(set(pairs), key=lambda pair: (-max(map(len, pair)), pair))
    return set(distinct[: len(distinct) - math.ceil(len(distinct) * reach - 1e-9) + 1])


def _rows(values: list, make) -> Column:
    return F.array(*(make(value) for value in values))


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """``(id, line, license, likeness)`` for every stretch of text that resembles a template.

    ``line`` counts from 0 and is where the stretch begins.  Of overlapping stretches the one with
    the most words in common counts, then the likelier one, then the first template by name.  Null
    and empty texts have none.  Each text is handled within its row; templates have two words or
    more.
    """
    known = [(name, template_pairs(text)) for name, texts in sorted(templates.items()) for text in texts]
    reach = least / (2 - least)  # of the smaller set in the larger one, if both share all they can
    begins: dict[str, list[tuple[int, int]]] = {}
    for nth, (_, pairs) in enumerate(known):
        telling = telling_pairs(pairs, reach)
        for at, pair in enumerate(pairs):
            if pair in telling:
                begins.setdefault(" ".join(pair), []).append((nth, at))
    rare = sorted({max(pair.split(), key=len) for pair in begins})
    lookup = F.create_map(*(
        item for pair, places in sorted(begins.items())
        for item in (F.lit(pair), _rows(places, lambda p: F.struct(F.lit(p[0]).alias("template"), F.lit(p[1]).alias("at"))))
    ))
    lengths = _rows(known, lambda k: F.lit(len(k[1])))
    sets = _rows(known, lambda k: F.array(*(F.lit(" ".join(pair)) for pair in sorted(set(k[1])))))
    names = _rows(known, lambda k: F.lit(k[0]))

    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    count = F.size("words") - 1
    pairs = F.zip_with(F.slice("words", F.lit(1), count), F.slice("words", F.lit(2), count), lambda a, b: F.concat_ws(" ", a, b))
    places = F.filter(F.transform("pairs", lambda pair, at: F.when(pair.isin(*begins), F.struct(pair.alias("pair"), at.alias("at")))), lambda p: p.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform("places", lambda place: F.transform(
        F.element_at(lookup, place["pair"]), lambda b: F.struct(b["template"].alias("template"), F.greatest(place["at"] - b["at"], F.lit(0)).alias("start"))
    ))))

    def compared(s: Column) -> Column:
        template, length = F.element_at(sets, s["template"] + 1), F.element_at(lengths, s["template"] + 1)
        window = F.array_distinct(F.slice("pairs", s["start"] + 1, length))
        common = F.size(F.array_intersect(window, template))
        return F.struct(
            s["start"].alias("start"), (s["start"] + length).alias("stop"), common.alias("common"),
            (2 * common / (F.size(window) + F.size(template))).alias("likeness"), (-s["template"]).alias("order"),
        )

    def better(o: Column, m: Column) -> Column:
        rank = [F.struct(x["common"], x["likeness"], x["order"], -x["start"]) for x in (o, m)]
        return (o["start"] <= m["stop"]) & (m["start"] <= o["stop"]) & (rank[0] > rank[1])

    near = F.filter("matches", lambda m, i: ~F.exists(
        F.slice("matches", F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.lit(2 * NEIGHBOURS + 1)), lambda o: better(o, m)
    ))
    # a line break with n other breaks and w words before it stands at place n + w of both
    both = F.regexp_extract_all("text", F.lit(WORD + "|\n"), F.lit(0))
    breaks = F.filter(F.transform(both, lambda token, at: F.when(token == "\n", at)), lambda at: at.isNotNull())
    words_before = F.transform(breaks, lambda at, nth: at - nth)
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumn("words", words)
        .where((F.size("words") > 1) & F.arrays_overlap("words", F.array(*map(F.lit, rare))))
        .withColumn("pairs", pairs).drop("words")
        .withColumn("places", places).where(F.size("places") > 0)
        .withColumn("matches", F.array_sort(F.filter(F.transform(starts, compared), lambda m: m["likeness"] >= least)))
        .where(F.size("matches") > 0)
        .select("id", near.alias("matches"), words_before.alias("breaks"))
        .select("id", F.inline(F.transform("matches", lambda m: F.struct(
            F.size(F.filter("breaks", lambda before: before <= m["start"])).alias("line"),
            F.element_at(names, 1 - m["order"]).alias("license"), m["likeness"].alias("likeness"),
        ))))
    )


def license_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices in all documents, with the line where they begin and their likeness."""
    return license_notices(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")
