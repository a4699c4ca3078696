"""Document quality as a Bradley-Terry ranking.

Every labelled good text is preferred to labelled poor ones. The model gives a text a worth,
a weighted sum of its features, and learns the weights by logistic loss on the differences of
features within the pairs. A text counts as good when its worth reaches the quantile of the
worths of labelled texts below which the share of poor ones lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatelake.llm.classifier_rows import byte_table, learning_rows, with_features
from climatelake.llm.frames import stored
from climatelake.llm.text_arrays import sums_by_text, word_bounds, word_hashes

GOOD = 0.7
# Texts of the rarer class in a slot, on average: so many that hardly a slot lacks a class.
SLOT_TEXTS = 32
_CLASSES = [byte_table(x) for x in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!", "#$%&*+=@^~\\", "|<>{}[]_/", ".,;:?", "\n")]


def quality_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rates of character classes, of repeated words and of different words, and lengths.

    Each rate appears as it is, as its root and as whether it is over a twentieth, so that a
    weighted sum can bend.
    """
    words, counts = word_hashes(raw, offsets)
    starts, ends, _ = word_bounds(raw, offsets)
    size, n = np.maximum(np.diff(offsets), 1), np.maximum(counts, 1)
    text = np.repeat(np.arange(len(counts)), counts)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((words, text))
    first = np.ones(len(words), bool)
    first[1:] = (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0)
    rates = [sums_by_text(c[raw], np.diff(offsets)) / size for c in _CLASSES]
    rates += [sums_by_text(again, counts) / n, 1 - sums_by_text(first, counts) / n,
              sums_by_text(ends - starts == 1, counts) / n]
    rates = np.column_stack(rates)
    length = np.log1p(counts)
    return np.column_stack([rates, np.sqrt(rates), rates > 0.05, length, length ** 2 / 10,
                            np.minimum(sums_by_text(ends - starts, counts) / n, 30) / 10, counts < 5])


@dataclass
class QualityRanking:
    """The features' weights and the worth from which a text counts as good."""

    weights: list[float]
    threshold: float

    def score(self, docs: DataFrame, to: str = "score") -> DataFrame:
        """Add a score from 0 to 1; texts at the threshold get ``GOOD``."""
        rows = with_features(docs, quality_features, "_features")
        above = _worth(self.weights) - self.threshold + float(np.log(GOOD / (1 - GOOD)))
        return rows.withColumn(to, 1 / (1 + F.exp(-above))).select(*[c for c in docs.columns if c != to], to)


def _worth(weights: list[float]) -> Column:
    products = F.zip_with("_features", F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _quantile(rows: DataFrame, value: Column, share: float) -> float:
    """The exact quantile, between two neighbours in proportion, found by a distributed sort."""
    place = share * (rows.count() - 1)
    first = int(place)
    ordered = rows.select(value.alias("value")).sort("value").rdd.zipWithIndex()
    near = sorted(ordered.filter(lambda x: first <= x[1] <= first + 1).map(lambda x: x[0][0]).collect())
    return near[0] + (near[-1] - near[0]) * (place - first)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, pairs_each: int = 8) -> QualityRanking:
    """Learn from all labelled texts; copies of a text count once.

    Each text is paired with up to ``pairs_each`` texts of the other class. Where the labels do
    not show both classes, all texts are alike, and good unless all labelled ones are poor.
    """
    rows = learning_rows(docs, labels, "quality", learn)
    ready = stored(with_features(rows, quality_features, "_features").drop("text"), "quality-features")
    good, poor = ready.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    size = len(quality_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    if not good or not poor:
        return QualityRanking([0.0] * size, 1.0 if poor else 0.0)
    pairs = _pairs(ready, max(1, int(min(good, poor)) // SLOT_TEXTS), pairs_each)
    # A pair counts the same from both sides, as the loss has no intercept.
    model = LogisticRegression(featuresCol="vector", labelCol="label", fitIntercept=False, regParam=1e-4,
                               maxIter=60).fit(pairs.select("label", array_to_vector("difference").alias("vector")))
    weights = [float(w) for w in model.coefficients]
    return QualityRanking(weights, _quantile(ready, _worth(weights), poor / (good + poor)))


def _pairs(ready: DataFrame, slots: int, pairs_each: int) -> DataFrame:
    """Every text's label and how its features differ from those of texts of the other class.

    Texts are dealt to slots, each with some of both classes. The first ``pairs_each`` of a class
    in a slot are the partners of all texts of the other class there.
    """
    dealt = ready.select("key", "label", "_features", F.pmod(F.xxhash64("key"), F.lit(slots)).alias("slot"))
    place = F.row_number().over(Window.partitionBy("slot", "label").orderBy("key"))
    partners = dealt.withColumn("place", place).where(F.col("place") <= pairs_each).select(
        "slot", (1 - F.col("label")).alias("label"), F.col("_features").alias("_other"))
    return dealt.join(partners, ["slot", "label"]).select(
        "key", "label", F.zip_with("_features", "_other", lambda x, y: x - y).alias("difference"))
