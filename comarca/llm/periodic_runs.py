"""Stretches of a text that repeat the same few words over and over.

Equal words at a distance (lag) form diagonals of the text compared with itself, and a
diagonal that goes on for long enough is a periodic run. The diagonals are kept sparse: a
word does not meet all its earlier occurrences, whose number grows with the square of the
text, but only the last one with the same words after it, for 1, 2, 4, 8, ... words. In a
run whose period is more than half of that context, and no longer than it, this occurrence
is always exactly one period back, so no run is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from comarca.llm.arrow import encode_slices, flat, map_texts, take_ragged
from comarca.llm.quality import BLANK

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def split_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words without white space, the offset of each word in them, and of each text among the words."""
    data, offsets = flat(texts)
    solid = ~BLANK[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(solid & (np.concatenate([[True], ~solid])[:-1] | begins[:-1]))
    before = np.concatenate([[0], np.cumsum(solid)])
    return data[solid], np.append(before[starts], before[-1]), np.searchsorted(starts, offsets)


def find_runs(words: np.ndarray, doc: np.ndarray, least_length: int = 6, least_times: int = 4) -> np.ndarray:
    """Every run as a row (start, length, period), in the order of start and period.

    ``words`` are numbers, equal for equal words, and ``doc`` the text each belongs to.
    """
    if least_times < 3:
        raise ValueError("a run must hold its period three times at least")
    at, context, found = np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    key = doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    while len(at):
        order = np.argsort(key, kind="stable")
        equal = np.diff(key[order]) == 0
        lag = np.zeros(len(at), np.int64)
        lag[order[1:][equal]] = (at[order[1:]] - at[order[:-1]])[equal]
        # A word next to one with the same lag lengthens its diagonal; any other one ends it.
        active = np.flatnonzero((2 * lag > context) & (lag <= context))
        ends = np.flatnonzero((np.diff(at[active]) != 1) | (np.diff(lag[active]) != 0))
        first, last = active[np.append(0, ends + 1)[: len(active)]], active[np.append(ends, len(active) - 1)[: len(active)]]
        period = lag[first]
        start, length = at[first] - period, at[last] + context - at[first] + period
        long_enough = length >= np.maximum(least_length, least_times * period)
        found.append(np.stack([start, length, period], 1)[long_enough])
        # Only words whose context occurs twice can have a longer one that does.
        number = np.empty(len(at), np.int64)
        number[order] = np.cumsum(np.append(True, ~equal))
        twice = np.zeros(len(at), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        at, number = at[twice], number[twice]
        after = np.searchsorted(at, at + context)
        whole = np.append(at, -1)[after] == at + context
        key = number[whole] * (len(twice) + 1) + number[after[whole]]
        at, context = at[whole], 2 * context
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark the places that lie in any of the stretches."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def joined(data: np.ndarray, bounds: np.ndarray, kept: np.ndarray, texts_at: np.ndarray) -> pa.StringArray:
    """The kept words of every text, with one space between them."""
    words, length = np.flatnonzero(kept), np.diff(bounds)[kept]
    texts_at = np.concatenate([[0], np.cumsum(kept)])[texts_at]
    gap = np.ones(len(words) + 1, np.int64)
    gap[texts_at] = 0
    ends = np.cumsum(length + gap[:-1])
    out = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    out[take_ragged(ends - length, length)] = data[take_ragged(bounds[words], length)]
    offsets = np.concatenate([[0], ends])[texts_at].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts_at) - 1, pa.py_buffer(offsets), pa.py_buffer(out))


def periodic_runs(
    docs: DataFrame, least_length: int = 6, least_times: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the periodic runs in the words of every whole text, and collapse them.

    Words stand between ASCII white space. A run is a stretch of words that repeats its
    smallest period at least ``least_times`` times (three or more) and has ``least_length``
    words; it is as long as the text allows. Returns the id column, ``runs`` (start, length and
    period, in words from 0, by start and period) and ``collapsed``, the text with one space
    between words and every run cut to its first period. Null and blank texts have no runs and
    an empty ``collapsed``; repeated rows give repeated rows; other columns are not read.
    """

    def run(texts: pa.StringArray):
        data, bounds, texts_at = split_words(texts)
        words, _ = encode_slices(data, bounds)
        doc = np.repeat(np.arange(len(texts)), np.diff(texts_at))
        runs = find_runs(words, doc, least_length, least_times)
        start, length, period = runs.T
        kept = ~covered(start + period, start + length, len(words))
        runs_at = np.searchsorted(start, texts_at).astype(np.int32)
        start = start - texts_at[doc[start]]
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], names=RUN.names)
        return None, [pa.ListArray.from_arrays(pa.array(runs_at), rows), joined(data, bounds, kept, texts_at)]

    fields = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return map_texts(docs, id_col, text_col, run, fields)
