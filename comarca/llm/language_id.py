"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed trigrams of its UTF-8 bytes. Each language is
described by a few centroids, found by clustering a sample of its texts; the language
of the most similar centroid (by cosine) is the prediction, and a text that is much less
similar than the sample's texts of that language, for its length, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.llm.arrow import flat, map_texts

BUCKETS = 1 << 13
MAX_LANGUAGES = 1000  # a model learns the most frequent ones
MAX_SAMPLE = 6000  # texts of all languages together that a model is fitted on
LEAST_TRIGRAMS = 8  # different ones; a shorter text is like nothing for want of letters alone
ROWS = 256  # texts turned into dense vectors at a time
LETTER = r"\p{L}"
# ASCII characters that are no letters count as a space.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray  # index into ``languages`` of each centroid
    usual: np.ndarray  # per language, what ``usual_similarity`` returns


def trigram_counts(texts: pa.StringArray) -> np.ndarray:
    """Matrix of damped trigram counts, one row per text."""
    data, offsets = flat(pc.utf8_lower(pc.fill_null(texts, "")))
    letters = np.concatenate([FOLD[data], np.full(2, 32, np.uint32)])
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - 13)
    # A trigram of spaces says nothing.
    blank = (letters[:-2] == 32) & (letters[1:-1] == 32) & (letters[2:] == 32)
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), (offsets[1:] - 2).tolist())):
        if end > start:
            own = mixed[start:end][~blank[start:end]]
            out[i] = np.bincount(own, minlength=BUCKETS)
    return np.log1p(out)


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms == 0, 1, norms)


def cluster(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Centroids of at most ``k`` clusters of unit vectors, by cosine."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):  # each new seed is the text least like the others
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = unit(np.stack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def usual_similarity(vectors: np.ndarray, sizes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Median similarity of a language's texts with its centroids, as such and by the root of their size.

    ``sizes`` are numbers of different trigrams. The similarity rises with their root until
    a text is long. Each text is left out of its own centroid, or a small cluster would look
    closer than it is; a language with a single text has 0.
    """
    own = np.eye(len(centroids), dtype=np.float32)[(vectors @ centroids.T).argmax(1)]
    totals = own.T @ vectors
    dots = vectors @ totals.T
    norms = np.sqrt(np.maximum((totals**2).sum(1) - own * (2 * dots - 1), 1))
    similar = np.maximum((dots - own) / norms, 0).max(1)
    return np.array([np.median(similar), np.median(similar / np.sqrt(np.maximum(sizes, 1)))], np.float32)


def train(
    labelled: DataFrame,
    texts_per_language: int = 300,
    clusters: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the centroids on at most ``texts_per_language`` labelled texts of each language.

    With very many languages each has fewer, so that all together stay within ``MAX_SAMPLE``.
    The sample is the texts with the smallest hash of their id, so it does not depend on
    the order of the rows; of texts that share an id and label, the least is used. Rows with a
    null id, text or label are not used. Only trigram counts of the sample reach the driver.
    Without a usable row the model has no language; of more than ``MAX_LANGUAGES`` different
    labels it learns the most frequent ones.
    """
    place = F.xxhash64("id")
    known = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    sizes = known.groupBy("label").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "label").limit(MAX_LANGUAGES).collect()
    texts_per_language = min(texts_per_language, MAX_SAMPLE // max(len(sizes), 1))
    # Hashes are even, so those below this bound hold about twice the sample, however large the table.
    bounds = {r["label"]: 2.0**63 * (4 * texts_per_language / r["size"] - 1) for r in sizes}
    bound = F.create_map(*[F.lit(x) for pair in bounds.items() for x in pair])[F.col("label")] if bounds else F.lit(0.0)
    order = W.partitionBy("label").orderBy(place, "id")
    chosen = known.where(place <= bound).withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    texts = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen.select("id", "label")), ["id", "label"], "left_semi")
    sample = sample.groupBy("id", "label").agg(F.min("text").alias("text"))

    def run(texts: pa.StringArray):
        parts = [trigram_counts(texts.slice(i, ROWS)) for i in range(0, len(texts), ROWS)]
        return None, [pa.array([v.tobytes() for part in parts for v in part.astype(np.float16)], pa.binary())]

    sample = sample.select(F.struct("label", "id").alias("key"), "text")
    rows = map_texts(sample, "key", "text", run, [T.StructField("counts", T.BinaryType())]).collect()
    if not rows:
        return LanguageModel([], np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), np.zeros(0, np.int64), np.zeros((0, 2), np.float32))
    rows.sort(key=lambda r: (r.key.label, str(r.key.id), r.counts))
    counts = np.stack([np.frombuffer(r.counts, np.float16) for r in rows]).astype(np.float32)
    labels = np.array([r.key.label for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors, languages = unit(counts * idf), sorted(set(labels.tolist()))
    groups = [cluster(vectors[labels == language], clusters) for language in languages]
    sizes = np.count_nonzero(counts, axis=1)
    usual = np.stack([usual_similarity(vectors[labels == x], sizes[labels == x], g) for x, g in zip(languages, groups)])
    owner = np.repeat(np.arange(len(languages)), [len(g) for g in groups])
    return LanguageModel(languages, idf, np.vstack(groups), owner, usual)


def predict(
    docs: DataFrame, model: LanguageModel, least_share: float = 1 / 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict the language of every whole text.

    Returns the id column, ``lang_pred``, ``score`` (cosine with the nearest centroid, 0
    to 1) and ``rejected``. A text that is null or has no letter is 'und' with score 0
    and is rejected, as is one whose score is below ``least_share`` of what is usual for texts
    of its length in its nearest language, which it keeps. Texts with fewer than ``LEAST_TRIGRAMS`` different trigrams are not
    rejected for their score. A model without a language calls every text 'und' and rejects
    only those without a letter. Equal similarities take the first language in order.
    Repeated rows give repeated rows; other columns are not read.
    """
    trained = len(model.owner) > 0

    def run(texts: pa.StringArray):
        languages, scores, rejected = [], [], []
        for start in range(0, len(texts), ROWS):
            part = texts.slice(start, ROWS)
            lettered = pc.fill_null(pc.match_substring_regex(part, LETTER), False).to_numpy(zero_copy_only=False)
            counts = trigram_counts(part)
            similar = unit(counts * model.idf) @ model.centroids.T if trained else np.zeros((len(part), 1), np.float32)
            best, sizes = similar.argmax(1), np.count_nonzero(counts, axis=1)
            if trained:
                top, by_root = model.usual[model.owner[best]].T
                far = similar.max(1) < least_share * np.minimum(top, by_root * np.sqrt(sizes))
                rejected += (~lettered | (far & (sizes >= LEAST_TRIGRAMS))).tolist()
            else:
                rejected += (~lettered).tolist()
            languages += [model.languages[model.owner[b]] if ok and trained else "und" for b, ok in zip(best, lettered)]
            scores += np.where(lettered, np.clip(similar.max(1), 0, 1), 0).astype(float).tolist()
        return None, [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]

    fields = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
    return map_texts(docs, id_col, text_col, run, fields)
