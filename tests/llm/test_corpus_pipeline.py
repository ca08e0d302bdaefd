"""Stages of the corpus pipeline on small rows built here; texts are made up for the tests."""

from __future__ import annotations

import random

from corpus_pipeline import keep_one_of_near_copies


def test_one_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(rng.choices("abcdefghij", k=200)) for _ in range(4))
    rows = [(None, a), (5, b), (5, b), (None, b), (3, c), (2, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((tuple(r) for r in keep_one_of_near_copies(spark, docs, "").collect()), key=str)
    assert got == sorted([(None, a), (5, b), (2, c), (None, d)], key=str)
