"""Tokenizers and packing by round trips; language and URL models by held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from comarca.llm import jobs, language_id, packing, sentencepiece, url_filter
from tests.llm.conftest import made_up_texts

ODD = ["", " ", "  a", "a" * 3000, " " * 900, "ab" * 300, "\n\n \n", "▁x ▁", "<s> <0x41> <|endoftext|>", "é☃𝒳 \x00z\x85 ", "你好世界 हिन्दी"]
LETTERS = "etaoinshr ,.-=/\\_{}()#*0123456789ABCé\n"


def test_subwords_equal_the_library(tokenizer_dir):
    import sentencepiece as library

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    reference, vocab = library.SentencePieceProcessor(model_file=path), sentencepiece.vocabulary(path)
    texts = [*ODD, *made_up_texts(1500, 2, LETTERS, 300)]
    ids, counts = sentencepiece.encode_texts(vocab, pa.array(texts))
    ends = np.cumsum(counts)
    want = reference.encode(texts)
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == want
    assert sentencepiece.decode_ids(vocab, ids, counts) == reference.decode(want)


def test_pieces_hold_the_ids_of_the_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # strings like <|endoftext|> are ordinary text
    texts = [*ODD, *made_up_texts(300, 4, LETTERS, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pieces = packing.token_pieces(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), capacity=32).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p.tokens for p in own) == ids.tobytes()
        assert [p.length for p in own[1:]] == [32] * (len(own) - 1)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]


def test_very_long_white_space_is_tokenised(tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 60_000, "x \t" + "\x1c" * 60_000 + " \n" * 40_000 + "\x1c", " " * 50_000 + "1" + "\u3000" * 70_000):
        ids = np.concatenate(packing.encode(text, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    lengths = [1 + zlib.crc32(str(i).encode()) % 100 for i in range(5000)]
    rows = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length int"), capacity=100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 100 and len(bins) <= 1.01 * sum(lengths) / 100
    with pytest.raises(Exception, match="every length"):
        packing.pack(spark.createDataFrame([(101,)], "length int"), capacity=100).collect()


def test_sequences_hold_the_tokens_of_every_text(odd_docs, tokenizer_dir):
    rank_file = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    rows = packing.training_sequences(odd_docs, rank_file, capacity=64).collect()
    want = packing.token_pieces(odd_docs, rank_file, capacity=64).collect()
    assert sorted(map(str, (r[:5] for r in rows))) == sorted(map(str, (tuple(r) for r in want)))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.tokens) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out), texts_per_language=60)
    found = language_id.predict(docs.where(held_out), model).join(docs, "doc_id")
    right, kept, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total and kept == total
    odd = spark.createDataFrame([(1, "12 34"), (2, None), (3, "你好世界"), (4, ""), (5, "A.")], "doc_id int, text string")
    rows = {r.doc_id: r for r in language_id.predict(odd, model).collect()}
    assert [i for i, r in rows.items() if not r.rejected] == [5]  # too short to be far from every language
    untrained = language_id.train(odd.withColumn("lang", F.lit(None).cast("string")))
    unknown = language_id.predict(odd, untrained).collect()
    assert {r.lang_pred for r in unknown} == {"und"} and sorted(r.doc_id for r in unknown if not r.rejected) == [3, 5]
    assert [rows[i].lang_pred == "und" for i in (1, 2, 3, 4)] == [True, True, False, True]


def test_long_texts_in_unlearned_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    finnish = "Suomen kieli kuuluu itämerensuomalaisiin kieliin ja sitä puhutaan pääasiassa Suomessa. Monet oppivat sen vasta koulussa. "
    turkish = "Türkçe dünyada yaygın olarak konuşulan dillerden biridir. Çocuklar okula başlamadan önce evde konuşmayı öğrenirler. "
    english = "The committee published its report on the new railway line in the spring, and most of the residents were pleased with it. "
    letters = " ".join(made_up_texts(1000, 8, "abcdefghijklmnopqrstuvwxyz", 10))
    chinese = " ".join(made_up_texts(1000, 9, [chr(c) for c in range(0x4E00, 0x9FA5)], 5))
    texts = [english, finnish, finnish * 20, turkish, letters, chinese]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = language_id.predict(odd, language_id.train(docs, texts_per_language=60)).collect()
    assert [r.doc_id for r in rows if not r.rejected] == [0]


def test_url_rules_and_classifier(spark):
    urls = [
        ("https://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org", "notexample.org", "", None, "allow"),
        ("http://a.com/de/x#y", "a.com", "/de/x", "com/de/", "block"),
        ("https://free-casino-bets.example.net/win", "free-casino-bets.example.net", "/win", None, "block"),
        ("https://library.example.net/en/catalogue", "library.example.net", "/en/catalogue", None, "allow"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, url_filter.example_urls(spark)).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None
    assert url_filter.judge_urls(pages.limit(0), {}, url_filter.example_urls(spark)).count() == 0


def test_page_urls_follow_the_fixed_rules(spark, tmp_path):
    urls = {
        "https://a.org/": ("org/", "allow"),
        "https://www.example.org/es/1": ("example.org/es/", "block"),
        "https://example.org/en/12": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"),
        "https://a.com/fr/1": ("com/fr/", "allow"),
        "https://a.com/de/1": ("com/de/", "block"),
    }
    spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(urls.values()))


def plain_rule(url: str | None, rules: dict[str, str]) -> tuple[str, str, str | None]:
    """Host, path and longest fitting rule, cut out character by character."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules for domain, start in [r.split("/", 1)] if f".{host}".endswith(f".{domain}") and path.startswith(f"/{start}")]
    return host, path, max(fits, key=len, default=None)


def test_url_rules_equal_a_plain_version(spark):
    parts = ["http", "://", "www.", "a.", "Example", "example.org", ".org", ".com", "org", "com", "/", "/en/1", "/es/", "fr/", "?", "#", ":", "É", "\n", " "]
    urls = [None, "", "://", *made_up_texts(3000, 13, parts, 9), *["http://" + u for u in made_up_texts(3000, 14, parts, 7)]]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.judge_urls(pages, rules, url_filter.example_urls(spark)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        want = plain_rule(urls[r.page_id], rules)
        assert (r.host, r.path, r.rule) == want
        assert r.verdict == (rules[r.rule] if r.rule else "block" if r.block_probability >= 0.5 else "allow")


def test_unwanted_hosts_kept_out_of_training(spark):
    host, path = url_filter.host_and_path(F.col("url"))
    labelled = url_filter.example_urls(spark)
    unseen = F.crc32(host) % 4 == 0
    hosts = labelled.where(unseen).select(host.alias("host"), path.alias("path"), "blocked")
    scored = url_filter.train(labelled.where(~unseen)).transform(url_filter.with_letters(hosts))
    counts = {(r.blocked, int(r.prediction)): r["count"] for r in scored.groupBy("blocked", "prediction").count().collect()}
    right = counts[1, 1]
    assert right >= 0.9 * (right + counts.get((1, 0), 0)) and right >= 0.9 * (right + counts.get((0, 1), 0))


def test_more_labels_than_a_model_learns(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    rows = [(i, "the cat and the dog", "en") for i in range(5)] + [(i + 5, "el gato y el perro", "es") for i in range(4)] + [(9, "kissa ja koira", "fi")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model.languages == ["en", "es"]


def test_bins_follow_the_sum_of_squares():
    pick, bins = random.Random(6), packing.OpenBins(20)
    gaps = []  # of all bins, as a plain version keeps them
    for _ in range(800):
        size = pick.randrange(1, 21)
        costs = {}
        for gap in {g for g in gaps if g >= size}:
            after = Counter(g for g in gaps if g)
            after[gap] -= 1
            after[gap - size] += gap > size
            costs[gap] = sum(n * n for n in after.values())
        number, offset = bins.place(size)
        if costs:
            assert costs[gaps[number]] == min(costs.values()) and offset == 20 - gaps[number]
            gaps[number] -= size
        else:
            assert (number, offset) == (len(gaps), 0)
            gaps.append(20 - size)
