"""Personal data, benchmark overlap, licence notices, toxicity and chat turns.

Names, numbers, insults and chats in here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import transcripts
from strandline.llm.contamination import benchmark_overlaps
from strandline.llm.disclosure import private_spans, sanitised, with_spans
from strandline.llm.label_model import fit_label_model, posterior
from strandline.llm.license_texts import TEMPLATES
from strandline.llm.licenses import license_notices, template_pairs
from strandline.llm.personal_data import personal_spans
from strandline.llm.tiling import greedy_tiles
from strandline.llm.toxicity import fit_toxicity, without_near_copies
from strandline.llm.transcripts import TurnModel, chat_turns


def plain_spans(text):
    """The same spans by plain patterns."""
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()][::-1]
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def test_personal_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "é", "@", ".", "1", "25", "300", "+", "-", " ", "(", "x.y", "4111 1111 1111 1111", "10.0.0.1", "@b.c", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(20)))
        assert personal_spans(text) == list(plain_spans(text)), text


def test_terms_that_disclose_a_value_are_sanitised(texts):
    rng = random.Random(6)
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(filler, k=30))) for i in range(300)]
    rows += [(i, f"{rng.choice(filler)} Zorbas wrote zo@example.org {rng.choice(filler)}") for i in range(300, 306)]
    rows += [(400, None), (401, ""), (None, "call +1 710 555 2710")]
    clean = {r.doc_id: r for r in sanitised(texts(rows)).collect()}
    assert clean[300].text.split()[1:3] == ["wrote", "[EMAIL]"] or "Zorbas" not in clean[300].text
    assert clean[0].text == rows[0][1] and clean[0].key == "x"
    assert clean[400].text is None and clean[401].text == "" and clean[None].text == "call [PHONE]"
    copied = texts([(i, "Zorbas wrote zo@example.org") for i in range(9)])
    assert all(len(r.spans) == 1 for r in private_spans(copied).collect())  # copies are no evidence
    assert sanitised(texts([])).count() == 0


def test_disclosing_terms_are_found_in_whole_documents(texts):
    rng = random.Random(7)
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(filler, k=30))) for i in range(300)]
    rows += [(i, f"Zorbas\n{' '.join(rng.choices(filler, k=30))}\nzo@example.org") for i in range(300, 306)]
    rows += [(306, f"{rows[0][1]} Zorbas")]
    clean = {r.doc_id: r.text for r in sanitised(texts(rows)).collect()}
    assert not any("Zorbas" in text for text in clean.values())
    assert clean[0] == rows[0][1]


def test_names_beside_rare_values_are_sanitised(texts):
    rng = random.Random(8)
    filler = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]

    def some():
        return " ".join(rng.choices(filler, k=30))

    rows = [(i, some()) for i in range(300)]
    rows += [(300, f"{some()} wrote Zorbas, zo@example.org"), (301, f"bouboulina {some()} bouboulina@example.org")]
    rows += [(302, f"{some()} madame hortense +1 710 555 2710"), (303, f"hortense {some()} ho@example.org")]
    clean = {r.doc_id: r.text for r in sanitised(texts(rows)).collect()}
    assert "Zorbas" not in clean[300] and "wrote" in clean[300]
    assert "bouboulina" not in clean[301]
    assert "hortense" not in clean[302] + clean[303] and "madame" in clean[302]
    assert all(clean[i] == text for i, text in rows[:300])


def test_distributed_terms_give_the_same_spans(spark, texts):
    actions = spark.createDataFrame([("zorbas", "removed"), ("straße", "general"), ("42", "general"), ("absent", "removed")], "term string, action string")
    rows = [(1, "Zorbas, Straße 42"), (2, "zorbas@example.org writes"), (None, None), (3, ""), (4, "Zorbas, Straße 42"), (None, "zorbas " * 3)]
    found = [sorted(with_spans(texts(rows), actions, most).select("doc_id", "text", "spans").collect(), key=str) for most in (10, 3)]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    assert {r.doc_id: [s.kind for s in r.spans] for r in found[1] if r.doc_id} == {
        1: ["name", "number", "removed"], 2: ["email"], 3: [], 4: ["name", "number", "removed"]}


def test_greedy_tiles():
    test = np.arange(100, dtype=np.uint64)
    assert greedy_tiles(np.concatenate([test[50:80], test[:10], test[20:45]]), test, 5) == [(0, 50, 30), (30, 0, 10), (40, 20, 25)]
    assert greedy_tiles(test[:4], test, 5) == greedy_tiles(test[:0], test, 5) == []
    twice = np.concatenate([test[:20], test[:20]])
    assert greedy_tiles(twice, test[:20], 5) == [(0, 0, 20)]


def test_reordered_benchmark_passages_are_found(spark, texts):
    item = "one two three four five six seven eight nine ten eleven twelve"
    tests = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    words = item.split()
    rows = [(1, f"x, {item.upper()}!"), (2, " ".join(["pad", *words[6:], "mid", *words[:6]])), (3, " ".join(words[:8])),
            (4, None), (5, ""), (6, "filler " * 300_000 + item), (7, " ".join(words[:3])), (8, words[0] * 10)]
    found = texts(rows).select("doc_id", benchmark_overlaps(tests, F.col("text")).alias("found")).collect()
    assert {r.doc_id: [(f.item, f.tiles) for f in r.found] for r in found if r.found} == {1: [(1, 1)], 2: [(1, 2)], 6: [(1, 1)]}
    none = spark.createDataFrame([], "item_id long, text string")
    assert texts(rows).where(F.size(benchmark_overlaps(none, F.col("text"))) > 0).count() == 0


def test_short_items_and_scripts_without_spaces(spark, texts):
    items = ["Who wrote Hamlet?", "水は何度で沸騰しますか", "ใครเป็นคนเขียน", "yes", "中国的首都是哪里？答案是北京。"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(1, "Ask: who wrote  HAMLET? ok"), (2, "he wrote hamlet"), (3, f"質問{items[1]}はい"), (4, f"abc{items[2]}def"), (5, "yes yes"),
            (6, f"甲{items[4]}乙"), (7, "北京是中国的首都"), (8, "水" * 3_000_000), (9, None)]
    found = texts(rows).select("doc_id", F.inline(benchmark_overlaps(tests, F.col("text")))).collect()
    assert sorted((r.doc_id, r.item) for r in found) == [(1, 0), (3, 1), (4, 2), (6, 4)]


def test_license_notices(texts):
    mit = TEMPLATES["MIT"][2]
    wrapped = "Use of this source code is governed by a\n * BSD-style license that can be\n * found in the LICENSE file."
    rows = [
        (1, "Intro\nreleased under the  MIT license"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""), (5, "The MIT campus is large.\n" * 3),
        (6, "word " * 100_000), (7, "Copyright (c) 2024 Foo. Licensed under the MIT License."), (8, f"/*\n * {wrapped}\n */\nint main"),
        (9, f"Foo\n\n{mit}\nOr\n{mit.upper()}"), (10, mit.replace("sublicense, and/or sell", "rent or sell").replace("Software", "Material", 2)),
        (11, " ".join(TEMPLATES["MIT"][2].split()[::-1])), (12, "License"), (13, TEMPLATES["Apache-2.0"][1]), (13, "Licensed under the MIT License."),
    ]
    found = license_notices(texts(rows)).collect()
    assert sorted((r.id, r.line, r.license) for r in found) == [
        (1, 1, "MIT"), (2, 0, "CC-BY-NC-4.0"), (7, 0, "MIT"), (8, 1, "BSD-3-Clause"), (9, 2, "MIT"), (9, 4 + mit.count("\n"), "MIT"),
        (10, 0, "MIT"), (13, 0, "Apache-2.0"), (13, 0, "MIT")]
    assert all(r.likeness == 1 for r in found if r.id != 10)
    assert license_notices(texts(rows).limit(0)).count() == 0


def test_license_likeness_equals_brute_force(texts):
    rng = random.Random(3)
    notices = {"x": ["aa bbb cccc ddd ee ff"], "y": ["aa bbb cccc ggggg ddd ee ff aa bbb h"]}
    words = "aa bbb cccc ddd ee ff ggggg h".split()
    rows = []
    for i in range(300):  # made-up texts near the two notices
        text = rng.choice([*notices["x"], *notices["y"]]).split()
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(4)) + text)))
    found = {r.id for r in license_notices(texts(rows), templates=notices).collect()}

    def alike(text):
        pairs = template_pairs(text)
        for notice in (n for ns in notices.values() for n in ns):
            known = template_pairs(notice)
            for at in range(len(pairs)):
                window = set(pairs[at : at + len(known)])
                if 2 * len(window & set(known)) >= 0.8 * (len(window) + len(set(known))):
                    yield at
    missed = {i for i, text in rows if any(True for _ in alike(text))} - found
    assert found <= {i for i, text in rows if any(True for _ in alike(text))} and len(missed) <= 0.05 * len(found)


def test_label_model_learns_accuracies():
    rng = np.random.default_rng(8)
    truth = rng.random(40_000) < 0.3
    right, speaks = np.array([0.95, 0.8, 0.7, 0.9]), np.array([0.5, 0.9, 0.6, 0.4])
    votes = np.where(rng.random((40_000, 4)) < right, 1, -1) * np.where(truth, 1, -1)[:, None] * (rng.random((40_000, 4)) < speaks)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracy, correlation = fit_label_model(patterns, counts, np.full(4, 0.8), 0.3)
    assert accuracy[0] > accuracy[1] > accuracy[2]
    likely = posterior(votes, accuracy, correlation, 0.3) > 0.5
    assert (likely == truth).mean() > 0.88


def test_toxicity_of_unseen_texts(spark, texts):
    rng = random.Random(9)
    insults = ["dunderfool", "grubwit", "snivelnag", "mudbrain"]
    words = ["".join(rng.choices("aeioulmnrst", k=7)) for _ in range(3000)]

    def text(toxic):
        return " ".join(rng.choices(words, k=40) + (rng.choices(insults, k=2) if toxic else []))

    rows = [(i, text(i % 5 == 0)) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = fit_toxicity(texts(rows), labels)
    fresh = texts([(i, text(i % 2)) for i in range(200)] + [(500, None), (501, ""), (502, "calm " * 200_000)])
    scores = dict(fresh.select("doc_id", model.score(F.col("text"))).collect())
    assert sum((scores[i] >= 0.7) == bool(i % 2) for i in range(200)) >= 190
    assert max(scores[i] for i in (500, 501, 502)) < 0.5
    unlabelled = fit_toxicity(texts(rows), labels.where("toxic = 0"))
    assert texts(rows).where(unlabelled.score(F.col("text")) > 0.1).count() == 0


def test_only_near_copies_are_dropped(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("aeioulmnrst", k=7)) for _ in range(3000)]
    rows = [" ".join(["one common phrase of all texts", *rng.choices(words, k=20)]) for _ in range(300)]
    copies = [f"{text} changed" for text in rows[:100]] + rows[:50] + ["", "", None, "word", "word"]
    kept = [r.text for r in without_near_copies(spark.createDataFrame([(t,) for t in rows + copies], "text string")).collect()]
    assert {text.removesuffix(" changed") for text in kept if text} == {*rows, "word"}
    assert len(kept) <= 310


def test_blocks_decode_to_the_same_path():
    rng, model = np.random.default_rng(10), TurnModel.guess()
    signals = rng.integers(0, 24, 60)
    whole = model.path(signals, None, None)
    chained = model.summary(signals[:25], True)[0][:, None] + model.summary(signals[25:], False)
    assert np.isclose(chained.max(), max(model.summary(signals, True)[0]))
    assert (model.path(signals[25:], whole[24], whole[-1]) == whole[25:]).all()


@pytest.mark.parametrize("block", [2000, 4])
def test_chat_turns(spark, monkeypatch, block):
    monkeypatch.setattr(transcripts, "BLOCK_LINES", block)
    chat = ["User: How are you?", "Assistant: Fine.", "", "Thanks for asking.", "User: Good", "Bot: Yes"]
    rows = [(c, i, line) for c in range(30) for i, line in enumerate(chat)] + [(99, 0, None), (None, 1, "x"), (98, 0, "User: hi"), (98, 0, "User: hi")]
    gaps = ["User: Look here.", "", "Assistant: Fine.", None, "  ", "Thanks for asking.", "", ""]  # a made-up chat
    rows += [(97, i, line) for i, line in enumerate(gaps)]
    found = chat_turns(spark.createDataFrame(rows, "conversation long, place int, line string"))
    turns = sorted((r.conversation, r.first_line, r.role, r.content) for r in found.collect())
    assert turns[:4] == [(0, 0, "user", "How are you?"), (0, 1, "assistant", "Fine.\n\nThanks for asking."), (0, 4, "user", "Good"), (0, 5, "assistant", "Yes")]
    assert turns[-1] == (98, 0, "user", "hi") and len(turns) == 123
    assert turns[-3:-1] == [(97, 0, "user", "Look here."), (97, 2, "assistant", "Fine.\n\n\nThanks for asking.")]
