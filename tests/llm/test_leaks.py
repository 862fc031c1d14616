"""Benchmark passages in documents against plain alignment, and the choice of toxicity settings."""

import random

import numpy as np

from airstream.llm import decontamination
from airstream.llm.decontamination import EDITS, contaminated_passages
from airstream.llm.toxicity import fit_ftrl, validated_loss

# All texts here are made up for the tests.
LETTERS = "abcdefghij klmno"


def edits_inside(item, text):
    """Fewest edits that turn `item` into some part of `text`."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (char != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def words(dice, size):
    return " ".join("".join(dice.choices(LETTERS, k=size)).split())


def changed(dice, text, edits):
    for _ in range(edits):
        at = dice.randrange(len(text))
        text = text[:at] + dice.choice(["", "x", text[at] + "y"]) + text[at + 1:]
    return text


def test_leaks_equal_plain_alignment(spark):
    dice = random.Random(11)
    items = [(i, words(dice, dice.randint(40, 110))) for i in range(5)]
    docs = []
    for k in range(30):
        copy = changed(dice, dice.choice(items)[1], dice.randint(0, 7))
        docs.append((k, " ".join(f"{words(dice, dice.choice([0, 60]))} {copy} {words(dice, dice.choice([0, 40]))}".split())))
    want = {(d, i): n for d, text in docs for i, item in items if (n := edits_inside(item, text)) <= int(EDITS * len(item))}
    found = contaminated_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == want
    assert 5 < len(want) < 30


def test_long_items_repeated_rows_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    dice = random.Random(2)
    long, short = words(dice, 700_000), words(dice, 80)
    docs = spark.createDataFrame([(1, f"before {long} after", "x"), (2, short, "x"), (2, short, "x"), (3, long[:100_000], "x"), (4, None, "x")],
                                 "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, long), (8, short), (8, short), (9, None)], "item_id long, text string")
    found = contaminated_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 7, 0), (2, 8, 0), (2, 8, 0)]


def test_settings_are_judged_on_folds_that_the_model_has_not_seen():
    dice = np.random.default_rng(4)
    rows = [np.unique(dice.integers(10, 5000, 20)).astype(np.int32) for _ in range(300)]
    labels = np.arange(300) % 2
    noise = validated_loss(rows, labels, np.arange(300) // 2 % 3, l1=0.1)
    marked = [np.append(row, label).astype(np.int32) for row, label in zip(rows, labels)]
    assert noise > 0.6 > 0.2 > validated_loss(marked, labels, np.arange(300) // 2 % 3, l1=0.1)
    assert len(fit_ftrl(marked, labels).places) < 10
