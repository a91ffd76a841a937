"""Every operator on odd documents and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comarca.llm import exact_dedup, language_id, license_scan, line_dedup, packing, pii, quality, sentencepiece, simhash
from tests.llm.conftest import TEXTS


def coded(docs):
    return sentencepiece.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def packed(docs):
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=1 << 20), capacity=1 << 20)


ONE_ROW_EACH = {
    "lines": line_dedup.drop_shared_lines,
    "near": simhash.near_duplicates,
    "exact": exact_dedup.exact_duplicates,
    "coded": coded,
    "packed": packed,
    "personal": pii.personal_data,
    "quality": quality.quality,
    "language": lambda docs: language_id.predict(docs, language_id.train(docs)),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_has_a_result(odd_docs, no_docs, name):
    ids = [r.doc_id for r in ONE_ROW_EACH[name](odd_docs).collect()]
    assert sorted(ids, key=str) == sorted((i for i, _ in TEXTS), key=str)
    assert ONE_ROW_EACH[name](no_docs).count() == 0


def test_copies_and_blank_texts_group(odd_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows if r.keep_id == 1} == {(1, 1, 3, True), (None, 1, 3, False)}
    # Blank texts are equal; the longest original stays.
    assert {r.doc_id for r in rows if r.keep_id == 4 and r.group_size == 4} == {2, 3, 4, None}
    near = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert near[4].component_id == 2 and near[4].fingerprint == "0" * 16


def test_keep_one_returns_the_documents_columns(odd_docs):
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6, 7]


def test_license_lines_of_repeated_rows(odd_docs, no_docs):
    rows = license_scan.license_notices(odd_docs).collect()
    assert [(r.line_no, r.license, r.dice) for r in rows] == [(2, "all-rights-reserved", 1.0)] * 3
    assert license_scan.license_notices(no_docs).count() == 0


def test_null_text_stays_null_where_text_is_returned(odd_docs):
    for docs, column in ((line_dedup.drop_shared_lines(odd_docs), "text"), (pii.personal_data(odd_docs), "redacted")):
        assert docs.where(F.col(column).isNull()).count() == 2
