"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as its number of set bits in each of 32 two-bit segments.
The Manhattan distance of two such count vectors never exceeds the number of
differing bits, so it bounds the search: pairs come from a grid over the count
space, are kept when their Manhattan distance allows it, and are then verified bit
by bit.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from comarca.llm.arrow import map_texts
from comarca.llm.components import connected_components
from comarca.session import ensure_checkpoint_dir

SEGMENTS = 32
SEGMENT_BITS = 1.25  # how much a segment's count tells two texts apart, as measured on prose
WINDOW = 1 << 16  # shingles hashed at a time, so long texts need no more memory
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, WINDOW):
        part = words[start : min(start + WINDOW, total) + shingle - 1]
        grams = [b" ".join(g) for g in zip(*(part[i:] for i in range(shingle)))] or [b" ".join(part)]
        hashes = np.fromiter((xxh64_intdigest(g, 42) for g in grams), ">u8", len(grams))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``bits``, the SimHash of each whole text (null counts as empty)."""

    def run(texts: pa.StringArray):
        return None, [pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())]

    return map_texts(docs, id_col, text_col, run, [T.StructField("bits", T.LongType())])


def segment_counts(bits: Column) -> Column:
    """Number of set bits in each two-bit segment, packed in the place of the segment."""
    high, low = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS)), bits.bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def manhattan(a: Column, b: Column) -> Column:
    """Sum of absolute differences of two packed vectors of counts 0, 1 or 2."""
    x = a.bitwiseXOR(b)
    high, low = F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW_BITS)), x.bitwiseAND(F.lit(LOW_BITS))
    return 2 * F.bit_count(high) + F.bit_count(low) - 2 * F.bit_count(high.bitwiseAND(low))


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def grid_blocks(fingerprints: int, max_bits: int) -> int:
    """Blocks of segments for so many fingerprints: as few as keep most cells to a single one.

    With more blocks a cell fixes more segments, so chance neighbours grow no faster than the corpus.
    """
    blocks, needed = max(2 * max_bits, 1), math.log2(max(fingerprints, 1))
    while blocks < SEGMENTS and SEGMENT_BITS * SEGMENTS * (blocks - max_bits) / blocks < needed:
        blocks += 1
    return blocks


def cell_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of the count vector that name a grid cell.

    Vectors within ``max_bits`` of each other differ in at most that many of the blocks of
    segments, so they agree in all others, and share a cell.
    """
    edges = [round(i * SEGMENTS / blocks) for i in range(blocks + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [signed(sum(c)) for c in combinations(masks, blocks - max_bits)]


def close_pairs(prints: DataFrame, max_bits: int = 3, blocks: int | None = None) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct values in column ``bits`` that differ in at most ``max_bits`` bits.

    The result is the same for any number of ``blocks`` above ``max_bits``; it follows the number of values.
    """
    blocks = blocks or grid_blocks(prints.count(), max_bits)
    cells = prints.select("bits", segment_counts(F.col("bits")).alias("counts")).select(
        "bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in cell_masks(max_bits, blocks)])).alias("grid", "cell")
    )
    left, right = cells.alias("l"), cells.alias("r")
    near = (
        (F.col("l.grid") == F.col("r.grid"))
        & (F.col("l.cell") == F.col("r.cell"))
        & (F.col("l.bits") < F.col("r.bits"))
        & (manhattan(F.col("l.counts"), F.col("r.counts")) <= max_bits)
        & (F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits)
    )
    return left.join(right, near).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns the id column, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in the group. Equal fingerprints count once in the search, so copies
    cost nothing there. Null and empty texts have fingerprint zero and are linked like
    any other; repeated rows stay; rows with a null id stay, and a group of null ids
    only has a null ``component_id``. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).toDF("id", "bits").checkpoint()
    classes = prints.groupBy("bits").agg(F.min("id").alias("first"))
    linked = connected_components(close_pairs(classes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    roots = classes.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = roots.groupBy("component").agg(F.min("first").alias("component_id"))
    named = roots.join(names, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Returns the columns of ``docs``. Of rows that repeat an id and text one stays; a
    null id comes after all others.
    """
    columns = docs.columns
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.md5(text).alias("text"))
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    keyed = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicates(keyed, shingle, max_bits, "key", "text")
    first = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
