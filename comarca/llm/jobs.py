"""One function per text job, taking ``(spark, tables_dir)``.

``documents.parquet`` holds doc_id, text, lang, source and n_chars; ``pages.parquet``
holds page_id, url and html; ``labels.parquet`` marks some documents as toxic (1) or not (0). Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import (
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    packing,
    periodic_runs,
    pii,
    quality,
    sentencepiece,
    simhash,
    toxicity,
    url_filter,
)

#: URL prefixes with a fixed verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (3-word shingles) and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def subword_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document under a 32k BPE model, with digests of ids and decoded text."""
    coded = sentencepiece.round_trip(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    cleaned = line_dedup.drop_shared_lines(documents(spark, tables_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines_removed")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.example_urls(spark))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts, and all spans as text."""
    found = pii.personal_data(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition and length measures of every document, and whether to keep it."""
    return quality.quality(documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of a document that is a licence notice."""
    return license_scan.license_notices(documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with the most periods, and digests of all runs and of the collapsed text."""

    def denser(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    runs = F.col("runs")
    most = F.reduce(runs, F.lit(None).cast(periodic_runs.RUN), denser)
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
