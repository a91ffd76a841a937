"""Remove boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.session import ensure_checkpoint_dir

LOG_BUCKETS = 10  # HyperLogLog sketches of 1,024 buckets: a relative standard error of 3 %
MARGIN = 0.15  # share around the threshold in which an estimate is not trusted
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def key_of(*columns: Column) -> Column:
    """A 128-bit key of the columns."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys (column ``line``) of the lines found on at least ``min_sites`` different sites.

    ``lines`` has ``line``, ``site``, and ``doc``, which orders the documents. A sketch of
    sites per line, merged by the aggregate, decides clear cases; lines whose estimate is
    near the threshold get an exact distinct count. ``first`` is the least document that
    holds the line.
    """
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", LOG_BUCKETS).alias("sketch"), F.min("doc").alias("first"))
    spread = sketches.select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
    spread = spread.where(F.col("sites") >= min_sites * (1 - MARGIN)).checkpoint()
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    # Dealt anew by line and site, so that a frequent line can be split over tasks in the join.
    near = lines.join(spread.where(~clear).select("line"), "line", "left_semi").select("line", "site")
    near = near.repartition("line", "site").distinct()
    exact = near.groupBy("line").count().where(F.col("count") >= min_sites)
    return spread.where(clear).select("line", "first").unionByName(spread.join(exact, "line", "left_semi").select("line", "first"))


def drop_shared_lines(
    docs: DataFrame,
    min_sites: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines found on ``min_sites`` or more sites from all documents but one.

    Lines are compared without outer white space; blank lines stay. The document with the
    smallest id (null last) keeps the line, so nothing disappears from the corpus.
    Returns the columns of ``docs`` with the shortened text, and ``n_lines_removed``
    (replaced where the input has it). A document may lose all its lines and is then
    empty; a null text stays null; a null site counts as no site; rows that repeat an id
    and text are treated alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() != "n_lines_removed"]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    text, site = F.col("row")[text_col].cast("string"), F.col("row")[site_col].cast("string")
    row = row.withColumn("doc", F.struct(F.col("row")[id_col].isNull().alias("unnamed"), F.col("row")[id_col].alias("id"), key_of(text).alias("text")))
    lines = row.select("doc", site.alias("site"), F.posexplode(F.split(text, "\n")).alias("at", "line")).withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    lines = lines.where("line != ''").withColumn("line", key_of(F.col("line")))
    shared = boilerplate_lines(lines, min_sites)
    # Per document, the places of the lines it loses: as many as it has lines at most.
    lost = lines.select("doc", "at", "line").join(shared, "line").where(F.col("doc") != F.col("first"))
    lost = lost.groupBy("doc").agg(F.collect_set("at").alias("lost"))
    joined = row.join(lost, "doc", "left").withColumn("parts", F.split(text, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "lost")
    kept = F.when(F.col("lost").isNull(), F.col("parts")).otherwise(F.transform(left, lambda at: F.get("parts", at)))
    joined = joined.withColumn("kept", kept)
    removed = F.coalesce(F.size("parts") - F.size("kept"), F.lit(0))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in own]
    return joined.select(*columns, F.when(text.isNull(), 0).otherwise(removed).alias("n_lines_removed"))
