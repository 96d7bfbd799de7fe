"""The quality classifier on texts made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from rivulet.llm.quality import FactorisationMachine, Features, labelled_sample, score_quality

SCHEMA = "doc_id long, text string, size long, label string"


def good(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(50)) + "."


def bad(rng):
    return rng.choice([good(rng).upper().replace(" ", "!! "), "buy now " * 40, good(rng).replace(" ", "*** ")])


def test_pairs_are_summed_by_squares():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(20, rank=3)
    machine.table, machine.bias = rng.normal(size=(20, 4)), 0.3
    slots, values = np.array([3, 7, 7, 11, 2, 5]), rng.normal(size=6)
    found, _ = machine.odds(slots, values, np.array([0, 4]))
    for odds, own in zip(found, ([0, 1, 2, 3], [4, 5])):
        single = sum(machine.table[slots[i], 0] * values[i] for i in own)
        pairs = sum(machine.table[slots[i], 1:] @ machine.table[slots[j], 1:] * values[i] * values[j]
                    for i, j in combinations(own, 2))
        assert odds == pytest.approx(0.3 + single + pairs)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(2)
    texts = [(bad(rng), 0) if i % 4 == 0 else (good(rng), 1) for i in range(400)]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, (t, _) in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([*((i, y) for i, (_, y) in enumerate(texts[:300])), (0, None), (1, 7), (None, 1), (5000, 0)],
                                   "doc_id long, label int")
    odd = spark.createDataFrame([(500, None, None, None), (501, "", 0, "y"), (502, " ", 1, "y"), (503, good(rng) * 500, 9, "y"),
                                 (504, texts[1][0], len(texts[1][0]), "z")], SCHEMA)
    found = {r.doc_id: r.score for r in score_quality(docs.union(odd), docs.where("doc_id < 300"), labels, ["size"]).collect()}
    assert np.mean([(found[i] >= 0.7) == (texts[i][1] == 1) for i in range(300, 400)]) >= 0.97
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 405
    assert found[504] == found[1]


def test_copies_enter_the_sample_once(spark):
    rows = [(i, "one text" if i < 90 else f"text {i}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(100)], "doc_id long, label int")
    texts, sizes = labelled_sample(docs, labels, 5)
    assert sizes == {0: 2, 1: 10}
    assert {r.label: r["count"] for r in texts.groupBy("label").count().collect()} == {0: 2, 1: 5}


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a text", 1, "x")], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert score_quality(docs, docs, labels.limit(0)).first().score == 0.5
    assert score_quality(docs.limit(0), docs, labels).count() == 0


def test_missing_values_have_their_own_bucket():
    make = Features(1)
    assert make.of("", [None])[0].tolist() != make.of("", [0.0])[0].tolist()
