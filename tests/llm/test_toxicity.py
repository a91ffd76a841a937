"""The toxicity classifier: naive Bayes ratios, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from comarca.llm import toxicity

LABELS = "doc_id int, toxic int"


def test_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out))).join(labels.where(held_out), "doc_id").collect()
    toxic, other = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    assert np.mean([a > b for a in toxic for b in other]) > 0.85
    assert np.mean([s < 0.5 for s in other]) > 0.95


def test_one_insult_in_a_long_text(spark):
    # Invented words; "grumbold" and "snivelor" are the insults of this test.
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("aeioulmnrst") for _ in range(pick.randrange(2, 9)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(pick.randrange(20, 300))]
        if i % 3 == 0:
            words[pick.randrange(len(words))] = pick.choice(["grumbold", "Snivelor!"])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)], LABELS))
    unseen = {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs.where("doc_id >= 450"), model).collect()}
    assert unseen == {i: i % 3 == 0 for i in range(450, 600)}
    fresh = spark.createDataFrame([(1, "You GRUMBOLD"), (2, None), (3, ""), (4, "a"), (5, "el amor " * 20_000)], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(fresh, model).collect()}
    assert scores[1] > 0.5 > max(scores[i] for i in (2, 3, 4, 5)) and scores[2] == scores[3]


def test_buckets_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "idiot", "ab", "one two", "", "Ünïcode x"]
    together = list(toxicity.held_buckets(pa.array(texts)))
    for text, found in zip(texts, together):
        plain = {tuple(g) for n in toxicity.LENGTHS for t in [list(toxicity.FOLD[list(f" {text.lower()} ".encode())])] for g in zip(*(t[i:] for i in range(n)))}
        assert len(found) == len(plain)
        assert found.tolist() == next(toxicity.held_buckets(pa.array([text]))).tolist()


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    nobody = spark.createDataFrame([], LABELS)
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (5, 0), (6, 0), (None, 1), (7, None), (99, 1)], LABELS)
    model = toxicity.train(odd_docs, labels)
    assert toxicity.score(odd_docs, model).count() == odd_docs.count() and toxicity.score(no_docs, model).count() == 0
    for known, share in ((nobody, 0), (labels.where("toxic = 1"), 1)):
        scores = [r.score for r in toxicity.score(odd_docs, toxicity.train(odd_docs, known)).collect()]
        assert len(scores) == odd_docs.count() and np.allclose(scores, share)
