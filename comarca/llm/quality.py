"""Rule-based document quality: length, symbols, and how much of a text repeats itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from comarca.llm.arrow import encode_slices, flat, map_texts, sums

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Largest share of a text's word characters inside n-grams that occur more than once, by n.
#: Far below the half of the words that may stand in repeated 3-word windows, since whoever
#: repeats a long n-gram repeats its windows too.
REPEAT_LIMITS = {5: 0.15, 7: 0.13, 10: 0.1}
#: Largest share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread numbers over 64 bits."""
    x = (x + BASE) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def repeated(values: np.ndarray) -> np.ndarray:
    """Mark the values that occur more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    maybe = np.zeros(1 << 16, bool)
    maybe[twice >> np.uint64(48)] = True
    marked = maybe[values >> np.uint64(48)]
    if len(twice):
        some = values[marked]
        marked[marked] = twice[np.minimum(np.searchsorted(twice, some), len(twice) - 1)] == some
    return marked


def inside_repeats(hashes: np.ndarray, doc: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n, the words inside an n-gram that its document holds twice or more.

    The hash of an n-gram rolls on from the hash of the one that is a word shorter.
    """
    out, rolled, salt = {}, np.zeros(len(hashes), np.uint64), mix(doc.astype(np.uint64) ^ BASE)
    for n in range(1, max(lengths) + 1):
        count = len(hashes) - n + 1
        if count <= 0:
            out |= {m: np.zeros(len(hashes), bool) for m in lengths if m >= n}
            break
        rolled = rolled[:count] * BASE + hashes[n - 1 :]
        if n in lengths:
            whole = doc[:count] == doc[n - 1 :]
            again = np.flatnonzero(whole)[repeated(mix(rolled[whole]) ^ salt[:count][whole])]
            edges = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + n, minlength=len(hashes) + 1)
            out[n] = np.cumsum(edges)[:-1] > 0
    return out


def measure(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """The counts of each text, and its word characters inside repeated n-grams and lines."""
    data, offsets = flat(texts)
    starts_char = (data & 0xC0) != 0x80
    blank, new_line = BLANK[data], data == 10
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    # Words: bytes other than white space, cut where white space or another text begins.
    first = ~blank & (np.concatenate([[True], blank])[:-1] | begins[:-1])
    solid = ~blank
    before = np.concatenate([[0], np.cumsum(solid)])
    starts = np.flatnonzero(first)
    bounds = np.append(before[starts], before[-1])
    codes, _ = encode_slices(data[solid], bounds)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    texts_at = np.searchsorted(starts, offsets)
    size = sums(starts_char[solid], bounds)
    out = {"n_words": np.diff(texts_at), "word_chars": sums(size, texts_at), "n_symbols": sums(SYMBOL[data], offsets)}
    spans = inside_repeats(mix(codes.astype(np.uint64)), doc, (3, *REPEAT_LIMITS))
    out["n_repeat_words"] = sums(spans[3], texts_at)
    for n in REPEAT_LIMITS:
        out[f"chars_in_{n}_grams"] = sums(np.where(spans[n], size, 0), texts_at)
    # Lines: everything between line feeds, compared as it stands.
    text = ~new_line
    heads = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(new_line) + 1]))
    heads = heads[heads < len(data)]
    line_codes, _ = encode_slices(data[text], np.concatenate([[0], np.cumsum(text)])[np.append(heads, len(data))])
    line_doc = np.searchsorted(offsets, heads, side="right") - 1
    chars = sums(starts_char & solid, np.append(heads, len(data)))
    _, earliest = np.unique(line_doc.astype(np.int64) << 32 | line_codes, return_index=True)
    again = chars > 0
    again[earliest] = False
    lines_at = np.searchsorted(heads, offsets)
    out["n_dup_lines"] = sums(again, lines_at)
    out["chars_in_dup_lines"] = sums(np.where(again, chars, 0), lines_at)
    return out


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text and decide whether to keep it.

    Returns the id column; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in 3-word windows that the text holds twice or more); the
    word characters inside repeated longer n-grams and repeated lines; ``base_failed``
    (under 50 words, or more than half of them repeated); and ``kept``, false if the base
    failed or the repeated share passes ``REPEAT_LIMITS`` or ``LINE_LIMIT``. A null or
    empty text has no words and fails. Repeated rows give repeated rows; other columns
    are not read.
    """
    names = [*COUNTS, *[f"chars_in_{n}_grams" for n in REPEAT_LIMITS], "chars_in_dup_lines"]

    def run(texts: pa.StringArray):
        m = measure(texts)
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        kept = ~failed & (m["chars_in_dup_lines"] <= LINE_LIMIT * m["word_chars"])
        for n, limit in REPEAT_LIMITS.items():
            kept &= m[f"chars_in_{n}_grams"] <= limit * m["word_chars"]
        return None, [*[pa.array(m[c], pa.int64()) for c in names], pa.array(failed), pa.array(kept)]

    fields = [*[T.StructField(c, T.LongType()) for c in names], T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    return map_texts(docs, id_col, text_col, run, fields)
