"""Encoding and decoding with a SentencePiece BPE model, in vectorised merge rounds.

A chunk of texts is cut where no piece of the vocabulary spans the cut, equal words
are encoded once, and all words are merged together: the symbols lie in one flat
array, a segmented minimum finds the best pair of every word (lowest rank, then
leftmost), these pairs merge at once, and words without a pair leave the array.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from comarca.llm.arrow import encode_slices, flat, map_texts, sums, take_ragged

SPACE = "▁"
NONE = np.int64(1 << 30)  # rank of a pair that is no piece
LONG_WORD = 200  # symbols; longer words are merged one by one with a heap


class Vocabulary:
    """Lookup tables of a model: pieces, pair ranks, and byte pairs inside pieces."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as model

        proto = model.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        norm, kind = proto.normalizer_spec, model.ModelProto.SentencePiece
        if norm.name != "identity" or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models with identity normalisation and a space before the text are supported")
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        self.size = len(proto.pieces)
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
        ranks = np.unique([-p.score for p in proto.pieces], return_inverse=True)[1]
        # Characters that occur only inside longer pieces get numbers after the pieces.
        letters = dict.fromkeys(c for p in normal for c in p if c not in normal)
        self.rare = np.array([ord(c) for c in letters], np.int64)
        symbol = normal | {c: self.size + i for i, c in enumerate(letters)}
        self.width = self.size + len(letters)
        self.of_char = np.full(0x110000, -1, np.int64)
        for c in {c for p in normal for c in p}:
            self.of_char[ord(c)] = symbol[c]
        self.of_char[ord(" ")] = symbol[SPACE]
        pairs = [
            (symbol[p[:k]] * self.width + symbol[p[k:]], i)
            for p, i in normal.items()
            for k in range(1, len(p))
            if p[:k] in symbol and p[k:] in symbol
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs = np.append(table[:, 0], np.int64(1) << 62)
        self.merged = np.append(table[:, 1], 0)
        self.ranks = np.append(ranks[table[:, 1]], NONE)
        self.pair_of = dict(zip(table[:, 0].tolist(), zip(self.ranks.tolist(), table[:, 1].tolist())))
        self.first_byte = next(i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE)
        # A byte pair that no piece holds is a safe place to cut; never cut inside a character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        surface = []
        for p in proto.pieces:
            text = b"" if p.type == kind.CONTROL else " ⁇ ".encode() if p.type == kind.UNKNOWN else p.piece.replace(SPACE, " ").encode()
            surface.append(bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else text)
            if p.type == kind.NORMAL and len(text) > 1:
                b = np.frombuffer(text, np.uint8)
                self.joined[b[:-1], b[1:]] = True
        self.joined = self.joined.reshape(-1)
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and number of the piece that each pair of symbols makes."""
        keys = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.pairs, keys)
        found = self.pairs[at] == keys
        return np.where(found, self.ranks[at], NONE), self.merged[at]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def merge_rounds(vocab: Vocabulary, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of every word until no pair is a piece.

    Returns the remaining symbols in order and their number per word.
    """
    first, out = starts, np.full(len(symbols), -1, np.int64)
    used = np.zeros(len(symbols), bool)
    sizes = np.diff(np.append(starts, len(symbols)))
    place, last = np.arange(len(symbols)), np.zeros(len(symbols), bool)
    last[starts + sizes - 1] = True
    rank, merged = vocab.look_up(symbols, np.append(symbols[1:], -1))
    rank[last] = NONE
    while len(starts):
        best = np.minimum.reduceat((rank << 32) | np.arange(len(symbols)), starts)
        live = (best >> 32) < NONE
        keep = np.repeat(live, sizes)
        done = ~keep
        out[place[done]], used[place[done]] = symbols[done], True
        at = best[live] & 0xFFFFFFFF
        symbols[at] = merged[at]
        last[at] = last[at + 1]
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        symbols, place, last, rank, merged = (x[keep] for x in (symbols, place, last, rank, merged))
        sizes = sizes[live] - 1
        starts = np.cumsum(sizes) - sizes
        # Only pairs that hold a new symbol change.
        changed = np.concatenate([at[~last[at]], (at - 1)[at > starts]])
        rank[at[last[at]]] = NONE
        rank[changed], merged[changed] = vocab.look_up(symbols[changed], symbols[changed + 1]) if len(changed) else (0, 0)
    return out[used], sums(used, np.append(first, len(used)))


def merge_long(vocab: Vocabulary, symbols: np.ndarray) -> np.ndarray:
    """The same merges for one long word, with a heap of pairs instead of rounds."""
    word, n = symbols.tolist(), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank, merged = (x.tolist() for x in vocab.look_up(symbols[:-1], symbols[1:]))
    heap = [(r, i, word[i], word[i + 1], m) for i, (r, m) in enumerate(zip(rank, merged)) if r < NONE]
    heapq.heapify(heap)
    while heap:
        _, i, left, right, new = heapq.heappop(heap)
        j = after[i]
        if word[i] != left or j >= n or word[j] != right:
            continue
        word[i], word[j], after[i] = new, None, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                found = vocab.pair_of.get(word[a] * vocab.width + word[b]) if word[a] >= 0 <= word[b] else None
                if found:
                    heapq.heappush(heap, (found[0], a, word[a], word[b], found[1]))
    return np.array([s for s in word if s is not None], np.int64)


def encode_words(vocab: Vocabulary, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and their number per word."""
    data, offsets = flat(words.cast(pa.string()))
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = sums((data & 0xC0) != 0x80, offsets)
    starts = np.cumsum(sizes) - sizes
    # Characters in no piece carry their code point as a negative number.
    symbols = vocab.of_char[code]
    symbols = np.where(symbols < 0, -1 - code, symbols)
    long = sizes > LONG_WORD
    keep = np.repeat(~long, sizes)
    short_ids, short_counts = merge_rounds(vocab, symbols[keep], np.cumsum(sizes[~long]) - sizes[~long])
    ids, counts = short_ids, np.zeros(len(sizes), np.int64)
    counts[~long] = short_counts
    if long.any():
        own = {i: merge_long(vocab, symbols[starts[i] : starts[i] + sizes[i]]) for i in np.flatnonzero(long).tolist()}
        for i, word in own.items():
            counts[i] = len(word)
        ids = np.empty(int(counts.sum()), np.int64)
        at = np.repeat(long, counts)
        ids[~at], ids[at] = short_ids, np.concatenate(list(own.values()))
    spelled = (ids < 0) | (ids >= vocab.size)
    if not spelled.any():
        return ids, counts
    # What is left of characters without a piece is spelled in bytes.
    chars = ids[spelled]
    chars = np.where(chars < 0, -1 - chars, vocab.rare[np.clip(chars - vocab.size, 0, max(len(vocab.rare) - 1, 0))] if len(vocab.rare) else 0)
    raw = np.frombuffer("".join(map(chr, chars.tolist())).encode(), np.uint8)
    width = np.ones(len(ids), np.int64)
    width[spelled] = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
    out = np.repeat(ids, width)
    out[np.repeat(spelled, width)] = raw.astype(np.int64) + vocab.first_byte
    return out, sums(width, np.concatenate([[0], np.cumsum(counts)]))


def encode_texts(vocab: Vocabulary, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and their number per text."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    empty = pc.equal(texts, "")
    data, offsets = flat(pc.if_else(empty, "", pc.binary_join_element_wise(" ", texts, "")))
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~vocab.joined[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    codes, words = encode_slices(data, bounds)
    ids, counts = encode_words(vocab, words)
    per_word = counts[codes]
    flat_ids = ids[take_ragged((np.cumsum(counts) - counts)[codes], per_word)]
    return flat_ids, sums(per_word, np.searchsorted(bounds, offsets))


def decode_ids(vocab: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """The text of each stretch of ids, without the space put before it."""
    size = vocab.surface_size[ids]
    data = vocab.surface[take_ragged(vocab.surface_start[ids], size)].tobytes()
    ends = np.cumsum(sums(size, np.concatenate([[0], np.cumsum(counts)]))).tolist()
    out, start = [], 0
    for end in ends:
        out.append(data[start + (data[start:end][:1] == b" ") : end].decode("utf-8", errors="replace"))
        start = end
    return out


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text, as the sentencepiece library gives them.

    Returns the id column and ``ids`` (array of int), without begin or end ids.
    A null or empty text has no ids; repeated rows give repeated rows; other
    columns are not read.
    """

    def run(texts: pa.StringArray):
        ids, counts = encode_texts(vocabulary(model_file), texts)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return None, [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))]

    return map_texts(docs, id_col, text_col, run, [T.StructField("ids", T.ArrayType(T.IntegerType()))])


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids: the id column, ``ids`` and ``decoded``.

    Defined for odd rows as ``encode``; a text without ids decodes to ''.
    """

    def run(texts: pa.StringArray):
        vocab = vocabulary(model_file)
        ids, counts = encode_texts(vocab, texts)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        decoded = pa.array(decode_ids(vocab, ids, counts), pa.string())
        return None, [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))), decoded]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return map_texts(docs, id_col, text_col, run, fields)
