"""Toxicity of documents: gradient-boosted trees over a few dense features, calibrated.

The features are how dense the words of two lexicons are (one given, one learned), how many
of them stand near a second-person word or are written with other characters, and the rates
of capitals and punctuation. Isotonic regression on labelled rows that the trees have not
seen turns their output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatelake.llm.classifier_rows import byte_table, learning_rows, with_features
from climatelake.llm.frames import map_arrow, stored
from climatelake.llm.text_arrays import LOWER, chunks, sums_by_text, text_bytes, word_hashes

# Insults, abuse and threats that need no context.
ABUSIVE_WORDS = """
abuse clown coward creep crap damn die disgusting dumb dumbass fool freak garbage hate idiot
idiotic jerk kill liar loser lunatic maggot moron moronic pathetic pig rat repulsive retard
scum shut stupid trash ugly vermin vile whore worthless wretch
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes eres".split()
NEAR = 3

# Words end at ASCII characters that are not letters, digits or signs that stand for letters.
_BETWEEN = ~byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789@$")
_BETWEEN[128:] = False
_SIGNS = byte_table("0134578@$")
_UNMASKED = LOWER.copy()
_UNMASKED[list(b"0134578@$")] = list(b"oieastbas")
_CAPITALS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CALLS = byte_table("!?")
_PUNCTUATION = byte_table("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _hashes(words: list[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.unique(word_hashes(raw, np.array([0, len(raw)]), _BETWEEN, _UNMASKED)[0])


def _listed(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(hashes), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes


def toxicity_features(learned: np.ndarray):
    """The feature function for a learned lexicon, given as sorted word hashes."""
    abusive, second = _hashes(ABUSIVE_WORDS), _hashes(SECOND_PERSON)

    def features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words, counts = word_hashes(raw, offsets, _BETWEEN, _UNMASKED)
        plain, _ = word_hashes(raw, offsets, _BETWEEN)
        given, own = _listed(words, abusive), _listed(words, learned)
        hit = given | own
        you = np.concatenate([[0], np.cumsum(_listed(words, second))])
        at, text = np.arange(len(words)), np.repeat(np.arange(len(counts)), counts)
        ends = np.cumsum(counts)
        low, high = np.maximum(at - NEAR, (ends - counts)[text]), np.minimum(at + NEAR + 1, ends[text])
        near = hit & (you[high] > you[low])
        n, size = np.maximum(counts, 1), np.maximum(np.diff(offsets), 1)
        by_word = [sums_by_text(x, counts) for x in (given, own, hit, near, hit & (words != plain))]
        by_byte = [sums_by_text(x[raw], np.diff(offsets)) / size for x in (_CAPITALS, _CALLS, _PUNCTUATION, _SIGNS)]
        return np.column_stack([*(x / n for x in by_word), by_word[2], *by_byte, np.log1p(counts)])

    return features


def learned_lexicon(rows: DataFrame, size: int, least: int = 5) -> np.ndarray:
    """Hashes of the words that tell toxic texts from others, at most ``size``.

    A word must occur in ``least`` toxic texts and in a hundredth of them, and its share of
    the toxic texts must be over twenty times that of the others.
    """

    def step(batches):
        for part in batches:
            raw, offsets = text_bytes(part.column("text"))
            label = part.column("label").to_numpy()
            for first, last in chunks(offsets):
                at = offsets[first:last + 1]
                words, counts = word_hashes(raw[at[0]:at[-1]], at - at[0], _BETWEEN, _UNMASKED)
                text = np.repeat(np.arange(last - first), counts)
                once = np.unique(np.column_stack([text.astype(np.uint64), words]), axis=0) if len(words) else \
                    np.zeros((0, 2), np.uint64)
                toxic = label[first:last][once[:, 0].astype(np.int64)]
                found, at = np.unique(once[:, 1], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "word": found.view(np.int64), "toxic": np.bincount(at, toxic, len(found)),
                    "clean": np.bincount(at, 1 - toxic, len(found))})

    toxic, clean = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    words = map_arrow(rows.select("text", "label"), step, "word long, toxic double, clean double") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    best = words.where((F.col("toxic") >= max(least, toxic / 100)) & (ratio > 20)).orderBy(
        F.desc("toxic"), "word").limit(size).collect()
    return np.sort(np.array([r["word"] for r in best], np.int64).view(np.uint64))


@dataclass
class ToxicityModel:
    """What scoring needs: the learned lexicon, the trees and the calibration."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, docs: DataFrame, to: str = "score") -> DataFrame:
        """Add the probability, from 0 to 1, that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(to, F.lit(self.rate))
        rows = with_features(docs, toxicity_features(self.lexicon), "_features")
        margin = _margin(self.trees, rows)
        rows = self.calibration.transform(margin)
        # A trace of the trees' own order ranks texts that calibration gives one probability.
        score = F.least(F.greatest(0.99 * F.col("_calibrated") + 0.01 * F.col("_margin"), F.lit(0.0)), F.lit(1.0))
        return rows.withColumn(to, score).select(*[c for c in docs.columns if c != to], to)


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("_vector", array_to_vector("_features")))
    return scored.withColumn("_margin", vector_to_array("_probability")[1]).drop("_vector", "_raw", "_probability", "_class")


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column,
                 lexicon_size: int = 500) -> ToxicityModel:
    """Learn from all labelled texts; copies of a text count once.

    Three quarters of them grow the trees and the rest calibrates. Where the labels do not
    show both classes, every text scores the share of toxic ones.
    Label some hundreds of toxic texts: with a dozen, texts without any abusive word may score high.
    """
    rows = learning_rows(docs, labels, "toxic", learn)
    part = F.pmod("key", F.lit(4))
    classes = rows.groupBy((part == 0).alias("calibrates")).agg(F.countDistinct("label").alias("n")).collect()
    if [r["n"] for r in classes] != [2, 2]:
        rate = rows.agg(F.avg("label")).first()[0]
        return ToxicityModel(np.zeros(0, np.uint64), None, None, rate or 0.0)
    lexicon = learned_lexicon(rows.where(part != 0), lexicon_size)
    ready = stored(with_features(rows.select("text", "label", "key"), toxicity_features(lexicon), "_features")
                   .drop("text"), "toxic-features")
    learner = GBTClassifier(featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=20, maxDepth=4,
                            stepSize=0.2, seed=7).setRawPredictionCol("_raw").setProbabilityCol("_probability")
    trees = learner.fit(ready.where(part != 0).withColumn("_vector", array_to_vector("_features")))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_calibrated").fit(
        _margin(trees, ready.where(part == 0)))
    return ToxicityModel(lexicon, trees, calibration, 0.0)
