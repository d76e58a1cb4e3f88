"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's latent *strength* is linear in its features, and the odds that it is preferred to
another are the exponential of the difference in strength. Training is therefore logistic regression
on feature differences. Preferences only determine relative strength, so the decision threshold is
a quantile of the strengths in the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    xxhash64,
)

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id, map_slices
from thermocline.llm.text_features import FEATURES, measure
from thermocline.session import materialize, create_local_df

# Minimum score for a document to be accepted. The strength threshold maps to this score.
PASS_SCORE = 0.7

_PAIRS_PER_DOCUMENT = 8
_STEPS_PER_UNIT = 64
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityThreshold:
    """The minimum accepted strength and the fraction of documents below it."""

    strength: float
    quantile: float


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for every row; texts without words get null."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        ratios, has_words = measure(batch["text"])
        offsets = pa.array(np.arange(len(batch) + 1) * len(FEATURES), pa.int32())
        features = pa.ListArray.from_arrays(
            offsets, ratios.ravel(), mask=pa.array(~has_words)
        )
        return {"doc_id": batch["doc_id"], "features": features}

    texts = docs.select(doc_id(), col("text").cast("string"))
    return materialize(
        map_slices(texts, extract_batch, "doc_id long, features array<double>")
    )


def build_preference_pairs(labels: DataFrame, sample_size: int = 5_000) -> DataFrame:
    """Build document id pairs of a ``winner`` with ``quality`` 1 and a ``loser`` with 0.

    Samples at most ``sample_size`` documents per label by hashing their ids.
    """

    def sample_doc_ids(quality: int) -> list[int]:
        ids = (
            labels.where(col("quality") == quality).select(doc_id()).dropna().distinct()
        )
        return [
            row.doc_id
            for row in ids.orderBy(xxhash64("doc_id"), "doc_id").take(sample_size)
        ]

    positives = sample_doc_ids(1)
    negatives = sample_doc_ids(0)
    pairs = {
        (positives[index % len(positives)], negatives[(index + shift) % len(negatives)])
        for index in range(
            max(len(positives), len(negatives)) if positives and negatives else 0
        )
        for shift in range(_PAIRS_PER_DOCUMENT)
    }
    return create_local_df(
        labels.sparkSession, sorted(pairs), "winner long, loser long"
    )


def learn_weights(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    l2_reg: float = 1e-5,
) -> np.ndarray:
    """Fit one weight per feature on at most ``max_pairs`` preferences, sampled by hash.

    Pairs are ignored if either document is unknown or has no words. If no pairs remain, all
    weights are 0.
    """
    winners = features.dropna().toDF("winner", "better")
    losers = features.dropna().toDF("loser", "worse")
    pairs = (
        preferences.select("winner", "loser")
        .join(winners, "winner")
        .join(losers, "loser")
    )
    sampled_pairs = pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    pair_features = sampled_pairs.select("better", "worse").toArrow()
    differences = ragged.flat(pair_features["better"]) - ragged.flat(
        pair_features["worse"]
    )
    return _minimise_logistic_loss(differences.reshape(-1, len(FEATURES)), l2_reg)


def compute_strengths(features: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``strength`` for every row; texts without words get null."""
    terms = (
        col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return features.select("doc_id", sum(terms).alias("strength"))


def find_quantile_threshold(strengths: DataFrame, quantile: float) -> QualityThreshold:
    """Find a threshold that rejects at most ``quantile`` of the texts, without splitting ties."""
    edges, cum_counts = _compute_cumulative_counts(
        strengths.withColumn("quality", lit(None).cast("int"))
    )
    cdf = cum_counts[0] / max(cum_counts[0, -1], 1)
    index = np.flatnonzero(cdf <= quantile)[-1]
    return QualityThreshold(float(edges[index]), float(cdf[index]))


def fit_threshold(strengths: DataFrame, labels: DataFrame) -> QualityThreshold:
    """Find the threshold with the fewest misclassifications, breaking ties toward their midpoint.

    Nothing is rejected unless at least one labelled text has ``quality`` 0.
    """
    doc_labels = labels.groupBy(doc_id()).agg(F.min("quality").alias("quality"))
    edges, (totals, positives, negatives) = _compute_cumulative_counts(
        strengths.join(doc_labels, "doc_id", "left")
    )
    errors = positives + negatives[-1] - negatives
    best = np.flatnonzero(errors == errors.min()) if negatives[-1] else np.array([0])
    index = best[np.abs(edges[best] - (edges[best[0]] + edges[best[-1]]) / 2).argmin()]
    return QualityThreshold(
        float(edges[index]), float(totals[index] / max(totals[-1], 1))
    )


def predict_quality(strengths: DataFrame, threshold: QualityThreshold) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= PASS_SCORE``.

    The score is the probability of being preferred to a fixed reference document whose strength
    is slightly below the threshold.
    """
    odds_against = exp(threshold.strength - col("strength")) * (1 - PASS_SCORE)
    score = coalesce(PASS_SCORE / (PASS_SCORE + odds_against), lit(0.0))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def classify(docs: DataFrame, labels: DataFrame, sample_size: int = 5_000) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and classify every row of ``docs``.

    Returns ``doc_id``, ``strength``, ``score`` and ``predicted``. The weights are fitted on at most
    ``sample_size`` documents per label; the threshold uses all documents and labels. Null, empty
    or blank texts score 0, and all other texts pass if there are no negative examples. Null labels
    are ignored, duplicate rows are preserved, and other columns are not read.
    """
    features = extract_features(docs)
    labels = labels.select(doc_id(), "quality").join(
        features.dropna(), "doc_id", "semi"
    )
    strengths = compute_strengths(
        features, learn_weights(features, build_preference_pairs(labels, sample_size))
    )
    return predict_quality(strengths, fit_threshold(strengths, labels))


def _compute_cumulative_counts(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced bin edges and the exact total, positive and negative counts below each.

    Features are fractions, so the weights bound the range of strengths and the histogram size.
    """
    bin_id = floor(col("strength") * _STEPS_PER_UNIT).alias("step")
    counts = count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0)
    rows = (
        strengths.where(col("strength").isNotNull())
        .groupBy(bin_id)
        .agg(*counts)
        .collect()
    )
    bins, *histogram = np.array(rows or [(0, 0, 0, 0)]).T
    bin_counts = np.zeros((3, np.ptp(bins) + 2), np.int64)
    bin_counts[:, bins - bins.min() + 1] = histogram
    return (
        bins.min() + np.arange(bin_counts.shape[1])
    ) / _STEPS_PER_UNIT, bin_counts.cumsum(1)


def _minimise_logistic_loss(differences: np.ndarray, l2_reg: float) -> np.ndarray:
    """Run Newton's method with step halving. The L2 term keeps weights finite on separable data."""
    num_pairs, weights = max(len(differences), 1), np.zeros(differences.shape[1])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum() / num_pairs
            + l2_reg / 2 * weights @ weights
        )

    previous_loss = math.inf
    while previous_loss - (current_loss := loss(weights)) > _TOLERANCE:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_reg * weights - error_probs @ differences / num_pairs
        hessian = (
            (differences.T * error_probs * (1 - error_probs)) @ differences / num_pairs
        )
        step = np.linalg.solve(hessian + l2_reg * np.eye(len(weights)), gradient)
        while loss(weights - step) > current_loss:
            step /= 2
        weights, previous_loss = weights - step, current_loss
    return weights
