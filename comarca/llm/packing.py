"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.llm.arrow import map_texts, take_ragged
from comarca.session import ensure_checkpoint_dir, work_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space that would exhaust the stack of the split pattern.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{50000,}")
PIECES_PER_TASK = 1 << 17


@lru_cache(maxsize=4)
def byte_bpe(rank_file: str, split: str = SPLIT):
    """Encoder of a byte-level BPE vocabulary kept as ranks (base64 token and rank per line)."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=split, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, rank_file: str) -> list[np.ndarray]:
    """Ids of a text, in one or more arrays."""
    encoder, ids, done = byte_bpe(rank_file), [], 0
    for blank in LONG_BLANK.finditer(text):
        # The pattern takes such a run as one part, but leaves its last character to what follows.
        end = blank.end() - (blank.end() < len(text))
        ids.append(encoder.encode_to_numpy(text[done : blank.start()], disallowed_special=()))
        ids.append(byte_bpe(rank_file, r"(?s:.+)").encode_to_numpy(text[blank.start() : end], disallowed_special=()))
        done = end
    return [*ids, encoder.encode_to_numpy(text[done:], disallowed_special=())]


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` tokens.

    Returns the id column, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``tokens``, the ids as little-endian unsigned 32-bit numbers.
    Every document ends with ``end_id``; strings that look like special tokens are
    ordinary text. Of a long document the first piece takes the remainder and all
    others are full. A null or empty text is the end id alone; repeated rows stay.
    """

    def run(texts: pa.StringArray):
        end = np.array([end_id], "<u4")
        ids = [[*encode(t or "", rank_file), end] for t in texts.to_pylist()]
        total = np.array([sum(map(len, parts)) for parts in ids], np.int64)
        count = -(-total // capacity)
        rows = np.repeat(np.arange(len(total)), count)
        piece = take_ragged(np.zeros(len(total), np.int64), count)
        head = total[rows] - (count[rows] - 1) * capacity
        start = np.where(piece == 0, 0, head + (piece - 1) * capacity)
        length = np.where(piece == 0, head, capacity)
        offsets = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
        data = np.concatenate([part for parts in ids for part in parts]).astype("<u4", copy=False)
        tokens = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return rows, [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens]

    fields = [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
    ]
    return map_texts(docs, id_col, text_col, run, fields)


class OpenBins:
    """Bins of one task, by the gap left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.bins = capacity, 0
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Bin and offset for an item: the open bin that leaves the smallest sum of
        squared counts per gap, or a new bin when the item fits in none."""
        # One bin less with gap g and one more with gap g - size changes the sum of
        # squares by 2 * (count[g - size] - count[g] + 1); a closed bin has no new gap.
        here = self.count[size:]
        change = 2 * (self.count[: len(here)] - here + 1)
        change[0] = 1 - 2 * here[0]
        change[here == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if here[best]:
            gap = best + size
            self.count[gap] -= 1
            number = self.open[gap].pop()
        else:
            gap, number = self.capacity, self.bins
            self.bins += 1
        if gap > size:
            self.count[gap - size] += 1
            self.open[gap - size].append(number)
        return number, self.capacity - gap


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Place rows with a length into sequences of at most ``capacity``.

    Returns all columns with ``sequence_id`` and ``offset`` (replaced where the input
    has them). The rows are dealt evenly over tasks of about ``PIECES_PER_TASK`` rows;
    each task places its rows from long to short and keeps only its open bins, so a
    task's memory does not grow with its rows. Rows with a null length, or one outside
    1 to ``capacity``, are an error; repeated rows are packed each.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    at = pieces.columns.index(length_col)
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch.column(at).to_pylist()
            if not all(s and 0 < s <= capacity for s in sizes):
                raise ValueError(f"every length must be from 1 to {capacity}")
            placed = np.array([bins.place(s) for s in sizes], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])], names=schema.names
            )

    order = [F.desc(length_col), *[F.col(f"`{c}`") for c in pieces.columns if c != length_col]]
    return pieces.repartition(tasks).sortWithinPartitions(*order).mapInArrow(run, schema)


def training_sequences(
    docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise and pack whole texts: the columns of ``token_pieces``, with ``sequence_id`` and ``offset``.

    The tokens are written once under the shared work folder; only lengths are packed, and
    the places joined to the tokens. Defined for odd rows as the two steps are.
    """
    spark = docs.sparkSession
    path = work_path(spark, "token_pieces")
    pieces = token_pieces(docs, rank_file, capacity, end_id, id_col, text_col)
    pieces.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    places = pack(pieces.select("row_number", "length"), capacity).drop("length")
    return pieces.join(places, "row_number").drop("row_number")
