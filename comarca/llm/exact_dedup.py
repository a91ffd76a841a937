"""Exact duplicates: texts that are equal once white space is removed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
FILTER_BITS = 27  # a filter of hashes has 2 to this power bits, 16 MB at most


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def maybe_among(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows whose ``hash`` is among ``hashes``, and a few others, found without a shuffle of ``rows``.

    The hashes become a bitmap of fixed size, which every task gets.
    """
    place = F.xxhash64("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = hashes.select(bucket.alias("bucket"), bit.alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = rows.withColumn("bucket", bucket).withColumn("bit", bit).join(F.broadcast(marks), "bucket")
    return found.where(F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1).select(rows.columns)


def exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents with equal normalised text and choose the one that stays.

    Documents group by a 128-bit hash of the normalised text. In groups of several, each
    text is compared with that of the group's first document, and texts that only share
    the hash are grouped by their bytes instead, so a collision never drops a document.
    Of equal texts the longest original (in code points) stays, then the smallest id.

    Returns one row per row of ``docs``: the id column, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text). Null, empty and blank texts are
    equal to each other. Rows that repeat an id and text are copies that share an id, so
    all of them carry ``kept`` of that id; a null id stays only when all ids of its group
    are null. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("body", without_white_space(F.col("text"))).withColumn("hash", content_hash(F.col("body")))
    # Sizes and digests are written once; texts are read again only for groups of several.
    digests = rows.select("id", "hash", F.sha2("body", 256).alias("sha"), F.coalesce(F.length("text"), F.lit(0)).alias("size")).checkpoint()
    several = digests.groupBy("hash").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    texts = maybe_among(rows.select("id", "hash", "body"), several)
    # The first text of a group is found by hash and id and written down, and the comparison deals
    # out anew what differs: Spark can then split the copies of one text over tasks in both joins.
    r, g = texts.alias("r"), several.alias("g")
    first = r.join(g, (F.col("r.hash") == F.col("g.hash")) & F.col("r.id").eqNullSafe(F.col("g.first")))
    first = first.groupBy("r.hash").agg(F.min("r.body").alias("first_body")).checkpoint()
    differing = texts.select("hash", "body").join(first, "hash").where("body != first_body")
    collided = differing.select("hash", F.sha2("body", 256).alias("sha"), "body").repartition("hash", "sha").distinct().checkpoint()
    # ``other`` is null but for texts that collide with a different one; mostly none does.
    named = digests.withColumn("other", F.lit(None).cast("string"))
    if not collided.isEmpty():
        named = digests.join(collided.withColumnRenamed("body", "other"), ["hash", "sha"], "left")
    best = F.min(F.struct(-F.col("size"), F.col("id").isNull(), "id"))["id"]
    groups = named.groupBy("hash", "other").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    a, b = named.alias("a"), groups.alias("b")
    same = (F.col("a.hash") == F.col("b.hash")) & F.col("a.other").eqNullSafe(F.col("b.other"))
    return a.join(b, same).select(
        F.col("a.id").alias(id_col),
        "b.keep_id",
        "b.group_size",
        F.col("a.id").eqNullSafe(F.col("b.keep_id")).alias("kept"),
        F.col("a.sha").alias("text_sha256"),
    )
