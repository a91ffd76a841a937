"""The corpus pipeline: every stage on odd rows, and one small corpus through all five."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comarca.llm import packing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def made_up_prose(seed: int, words: int = 120) -> str:
    """English function words around words invented for the test, different for every seed."""
    pick, common = np.random.RandomState(seed), "the of and to in is that it was for on with as at by from".split()
    return " ".join(common[i % 16] if i % 3 else "w" + "".join(pick.choice(list("aeiounrst"), 5)) for i in pick.randint(0, 10_000, words))


@pytest.mark.parametrize("name", [n for n in STAGES if n != "packing"])
def test_stages_return_documents_for_odd_repeated_and_no_rows(spark, odd_docs, no_docs, name):
    kept = STAGES[name](spark, odd_docs, "")
    assert kept.schema.names == odd_docs.columns
    ids = [r.doc_id for r in odd_docs.collect()]
    found = [r.doc_id for r in kept.collect()]
    assert set(found) <= set(ids) and all(found.count(i) <= ids.count(i) for i in found)
    assert STAGES[name](spark, no_docs, "").count() == 0


def test_packing_of_odd_repeated_and_no_rows(spark, odd_docs, no_docs):
    packed = STAGES["packing"](spark, odd_docs, "")
    ids = [r.doc_id for r in packed.where("piece = 0").collect()]
    assert sorted(ids, key=str) == sorted((r.doc_id for r in odd_docs.collect()), key=str)
    assert STAGES["packing"](spark, no_docs, "").count() == 0


def test_what_each_stage_does_to_odd_rows(spark, odd_docs):
    texts = {name: {r.doc_id: r.text for r in STAGES[name](spark, odd_docs, "").collect()} for name in STAGES if name != "packing"}
    assert not {2, 3, 4} & set(texts["language"])  # null, empty and blank texts are in no language
    assert texts["boilerplate_lines"][2] is None and texts["boilerplate_lines"][3] == ""
    assert sorted(texts["near_duplicates"]) == [1, 2, 5, 6, 7]
    assert texts["personal_data"][2] is None and len(texts["personal_data"]) == len({r.doc_id for r in odd_docs.collect()})


def test_a_small_corpus_through_all_stages(spark, tmp_path, tokenizer_dir):
    own = [made_up_prose(i) for i in range(40)]
    notice = "This site is run by the invented society of the test and its friends."
    texts = [f"{text}\n{notice}" for text in own]
    texts[7] += "\nWrite to jane.roe@example.org today."  # an address made up for the test
    texts += [texts[3], texts[4].replace("\n", "\n\n"), "12 34 56", "字" + "漢字仮名" * 60]
    rows = [(i, t, "en" if i < 40 else None, f"site{i % 8}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoder = packing.byte_bpe(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    pieces = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id] = pieces.get(r.doc_id, []) + np.frombuffer(r.tokens, "<u4").tolist()
    left = {i: decoder.decode(ids[:-1]) for i, ids in pieces.items()}
    # Copies, the text without letters and the one in another script are gone; the notice stays in one document.
    assert sorted(left) == list(range(40))
    assert [i for i, text in left.items() if notice in text] == [0]
    assert all(left[i].startswith(own[i]) for i in left)
    assert "jane.roe" not in left[7] and "[EMAIL]" in left[7]
