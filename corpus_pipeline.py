"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result as Parquet under the shared work folder and reads it again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.llm import language_id, line_dedup, packing, pii, simhash
from comarca.llm.jobs import documents, tokenizer_file
from comarca.session import work_path


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value, next to its text, to pass through an operator untouched."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def with_columns(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from ``row``, some of them changed."""
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are like no language of the corpus; name the language where it is missing.

    Null and empty texts, and those without a letter, are in no language and go too. Repeated rows are
    judged alike. Where no document has a language, none is dropped for being unlike one.
    """
    model = language_id.train(docs)
    judged = language_id.predict(whole_rows(docs), model, id_col="row").where(~F.col("rejected"))
    return with_columns(judged, docs, lang=F.coalesce(F.col("row.lang"), F.col("lang_pred")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many sources share from all documents but one.

    A null text stays null, and a document that loses all its lines stays with an empty text. Rows that repeat
    an id and text keep the same lines.
    """
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Null, empty and blank texts form a group of their own. Of repeated rows one stays; a null id stays
    only in a group without any other.
    """
    return simhash.keep_one(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; null texts stay null, and every row stays."""
    clean = pii.personal_data(whole_rows(docs), id_col="row")
    return with_columns(clean, docs, text=F.col("redacted"), n_chars=F.length("redacted").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of the remaining documents in training sequences.

    Null and empty texts are an end token alone; repeated rows are packed each.
    """
    return packing.training_sequences(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("boilerplate_lines", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences with their tokens."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
