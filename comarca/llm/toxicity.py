"""Toxic texts, by a linear classifier on character n-grams weighted by naive Bayes.

Whether a text holds an n-gram counts as the logarithm of the ratio of how often toxic and
other texts do, so a rare insult weighs more than any number of ordinary n-grams; logistic
regression then fits a factor to each of these ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.llm.arrow import chunks, flat, map_texts
from comarca.session import ensure_checkpoint_dir

LENGTHS = (4, 5, 6)  # in bytes of lower-cased text
BITS = 20  # n-grams are hashed to so many bits
CHOSEN = 2048  # buckets that tell the labels apart best, which the regression is fitted on
SAMPLE = 4000  # texts of each label that a model is fitted on, 65,535 at most
TASKS = 8  # that count the sample
# ASCII characters that are no letters count as a space.
FOLD = np.arange(256, dtype=np.uint32)
FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray  # those with a weight, in order
    weights: np.ndarray
    bias: float


def grams(texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hash of the n-gram at every place where one fits, and the offset of each text in them."""
    # A space before and after each text, so that words at its ends look like others.
    spaced = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = flat(spaced)
    letters, rolled = FOLD[data], np.zeros(len(data), np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        rolled = rolled[: max(len(data) - n + 1, 0)] * np.uint32(0x9E3779B1) + letters[n - 1 :]
        if n in LENGTHS:
            fits = np.ones(len(data), bool)
            for back in range(1, n):
                fits[np.maximum(offsets[1:] - back, offsets[:-1])] = False
            before = np.concatenate([[0], np.cumsum(fits)])
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield mixed[fits[: len(mixed)]] >> np.uint32(32 - BITS), before[offsets]


def held_buckets(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """The different buckets of each text."""
    hashed = list(grams(texts))
    for i in range(len(texts)):
        yield np.unique(np.concatenate([h[at[i] : at[i + 1]] for h, at in hashed]))


def held_choice(texts: pa.StringArray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in ``buckets`` of every chosen bucket that a text holds, each pair once."""
    chosen, pairs = np.zeros(1 << BITS, bool), []
    chosen[buckets] = True
    for hashed, at in grams(texts):
        found = np.flatnonzero(chosen[hashed])
        text = np.searchsorted(at, found, side="right") - 1
        pairs.append(text * len(buckets) + np.searchsorted(buckets, hashed[found]))
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(buckets), 1))


def log_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Naive Bayes log-count ratio of each bucket, from the number of texts of each label that hold it."""
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))


def telling(counts: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
    """The buckets whose shares of toxic and of other texts differ most, for their spread; in order.

    ``counts`` has a row for the other texts and one for the toxic ones, ``texts`` their numbers.
    """
    clean, toxic = counts / texts[:, None]
    both = counts.sum(0) / texts.sum()
    gap = np.abs(toxic - clean) / np.sqrt(both * (1 - both) * (1 / texts).sum() + 1e-9)
    gap[counts.sum(0) < 3] = 0  # what only one or two texts hold tells nothing
    best = np.argsort(-gap, kind="stable")[:most]
    return np.sort(best[gap[best] > 0])


def fit(texts: np.ndarray, places: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, share: np.ndarray, strength: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent; the weights of the buckets, and the bias.

    ``texts`` and ``places`` pair each text with the buckets it holds, whose value is their
    ratio; ``toxic`` holds the labels and ``share`` the weight of each text.
    """
    values = ratios[places]

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(texts, values * w[places], len(toxic)) + w[-1]

    def back(errors: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(places, values * errors[texts], len(ratios)), errors.sum())

    # The steepest direction bounds the step that is safe.
    steep = np.ones(len(ratios) + 1)
    for _ in range(30):
        steep = back(share * scores(steep))
        bend = np.linalg.norm(steep)
        steep /= bend
    penalty = np.append(np.full(len(ratios), strength), 0)
    w = ahead = np.zeros(len(ratios) + 1)
    pace = 1.0
    for _ in range(steps):
        slope = back(share * (1 / (1 + np.exp(-scores(ahead))) - toxic)) + penalty * ahead
        new, faster = ahead - slope / (bend / 3 + strength), (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        w, ahead, pace = new, new + (pace - 1) / faster * (new - w), faster
    return w[:-1] * ratios, float(w[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = SAMPLE,
    strength: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on at most ``texts_per_label`` texts of each label, 1 for toxic and 0 for others.

    ``labels`` names texts of ``docs`` by their id. The sample is the ids with the smallest
    hashes, whatever the order of the rows, and its texts weigh as much as all labels of
    their kind. Of texts that share an id the least is used; rows with a null id, text or label
    are not. With labels of one kind only, the model gives every text their share.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().where(F.col("label").isin(0, 1))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("id"), F.col("id")
    sample = [known.where(F.col("label") == label).distinct().orderBy(*order).limit(texts_per_label) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    texts = texts.join(F.broadcast(sample[0].unionByName(sample[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    texts = texts.repartition(TASKS, "id").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = np.zeros((2, 1 << BITS), np.uint16), [0, 0]
        for batch in batches:
            for marks, part in chunks(batch):
                for label, buckets in zip(marks.to_pylist(), held_buckets(part)):
                    held[label][buckets] += 1
                    number[label] += 1
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(number), pa.array([h.tobytes() for h in held])], names=["label", "texts", "held"])

    counts, numbers = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
    for r in texts.select("label", "text").mapInArrow(count, "label long, texts long, held binary").toLocalIterator():
        counts[r.label] += np.frombuffer(r.held, np.uint16)
        numbers[r.label] += r.texts
    if not numbers.all():
        share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    buckets = telling(counts, numbers, CHOSEN)
    ratios = log_ratios(counts[1], counts[0], numbers[1], numbers[0])[buckets]

    def choose(part: pa.StringArray):
        text, place = held_choice(part, buckets)
        ends = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
        return None, [pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))]

    keyed = texts.select(F.struct("label", "id").alias("key"), "text")
    rows = map_texts(keyed, "key", "text", choose, [T.StructField("places", T.ArrayType(T.IntegerType()))]).collect()
    rows.sort(key=lambda r: (r.key.label, r.key.id))
    toxic, held = np.array([r.key.label for r in rows]), [len(r.places) for r in rows]
    share = np.array([sizes[0], sizes[1]])[toxic] / numbers[toxic]
    places = np.array([p for r in rows for p in r.places], np.int64)
    weights, bias = fit(np.repeat(np.arange(len(rows)), held), places, ratios, toxic, share / share.sum(), strength)
    return ToxicityModel(buckets, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1, the likelier toxic the higher.

    Returns the id column and ``score``. A null or empty text holds no n-gram and has the
    score that the model gives to such texts. Repeated rows give repeated rows; other columns are
    not read.
    """

    def run(texts: pa.StringArray):
        text, place = held_choice(texts, model.buckets)
        total = np.bincount(text, model.weights[place], len(texts)) + model.bias
        return None, [pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))]

    return map_texts(docs, id_col, text_col, run, [T.StructField("score", T.DoubleType())])
