"""Flat numpy views of Arrow text columns, for functions that run in ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 4 << 20


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    function: Callable[[pa.StringArray], tuple[np.ndarray | None, list[pa.Array]]],
    fields: list[T.StructField],
) -> DataFrame:
    """Apply ``function`` to chunks of whole texts; return the id and its columns.

    ``function`` gets a string array (nulls kept) of about ``CHUNK_BYTES``, so its
    working arrays stay small whatever the batch size; a longer text comes alone.
    It returns the new columns, and the row of the chunk each output row belongs to
    (``None``: one output row per text).
    """
    id_type = docs.select(F.col(id_col)).schema[0].dataType
    schema = T.StructType([T.StructField(id_col, id_type), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in chunks(batch):
                rows, columns = function(texts)
                ids = ids if rows is None else ids.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Slices of (ids, texts) with at most ``CHUNK_BYTES`` of text, one row at least."""
    ids, texts = batch.column(0), batch.column(1).cast(pa.string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
        yield ids.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def flat(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in one array, and the offset of each text in it."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets; 0 for an empty stretch."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def encode_slices(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.BinaryArray]:
    """Number equal byte slices alike: the code of each slice, and the distinct slices."""
    slices = pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    encoded = slices.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def take_ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices that read the stretches (start, length) one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
