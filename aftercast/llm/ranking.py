"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, the odds that one document is preferred over another grow with the
difference of their strengths. Strength is linear in the text features, so training is logistic
regression on feature differences. Strengths only rank documents; a corpus-wide quantile threshold
then determines which are kept and which are rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import settle
from aftercast.llm.logistic import fit_logistic
from aftercast.llm.text_features import FEATURE_COUNT, extract_text_features

MAX_PAIRS = 30_000

# Strengths are clipped and binned, which bounds the size of their histogram.
_MAX_STRENGTH = 64.0
_BINS_PER_UNIT = 16
# Lower bound on the feature scale, to avoid amplifying features that barely vary across pairs.
_MIN_SPREAD = 0.05


class QuantileThreshold(NamedTuple):
    """A strength threshold and the fraction of the corpus below it."""

    strength: float
    quantile: float


def build_preference_pairs(labels: DataFrame, num_rounds: int = 4) -> DataFrame:
    """Build (``winner``, ``loser``) document pairs whose ``good`` is true and false, respectively.

    In each of ``num_rounds`` rounds, documents are hashed into small buckets and paired with one of
    the opposite class in their bucket. The pair count is thus linear in the labels, not quadratic.
    """
    class_counts = dict(labels.groupBy("good").count().collect())
    num_buckets = max(
        1, min(class_counts.get(True, 0), class_counts.get(False, 0)) // 2
    )
    round_hash = F.xxhash64("doc_id", "deal")
    bucketed = labels.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.lit(num_rounds)))
    )
    bucketed = bucketed.withColumn("pool", F.pmod(round_hash, F.lit(num_buckets)))
    representatives = bucketed.groupBy("deal", "pool", "good").agg(
        F.min_by("doc_id", round_hash).alias("rival")
    )
    pairs = bucketed.join(
        representatives.withColumn("good", ~F.col("good")), ["deal", "pool", "good"]
    )
    return pairs.selectExpr(
        "if(good, doc_id, rival) AS winner", "if(good, rival, doc_id) AS loser"
    )


def fit_strengths(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge_penalty: float = 1.0,
) -> DataFrame:
    """Return each document's ``strength``, fitted on at most ``max_pairs`` pairs sampled by hash.

    Strengths are centred on the mean of the sampled documents. With no pairs, all strengths are 0.
    """
    sample = preferences.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs)
    sample = settle(sample.select("winner", "loser").distinct(), "preferences")
    sample_ids = sample.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    sample_features = (
        features.join(sample_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    doc_ids, feature_lists = sample_features.toArrow().sort_by("doc_id").columns
    vectors = (
        feature_lists.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
        .astype(float)
    )
    index_by_doc_id = {doc_id: idx for idx, doc_id in enumerate(doc_ids.to_pylist())}
    pairs = [
        [index_by_doc_id.get(doc_id) for doc_id in pair] for pair in sample.collect()
    ]
    pairs = np.array(sorted(pair for pair in pairs if None not in pair), int).reshape(
        -1, 2
    )

    differences = vectors[pairs[:, 0]] - vectors[pairs[:, 1]]
    scale = np.sqrt(np.sum(differences**2, axis=0) / max(len(pairs), 1)).clip(
        _MIN_SPREAD
    )
    weights = fit_logistic(differences / scale, ridge_penalty) / scale
    mean_strength = float(np.sum(vectors @ weights)) / max(len(vectors), 1)
    strength = sum(
        F.col("features")[idx] * weight for idx, weight in enumerate(weights.tolist())
    )
    clipped = F.greatest(
        F.least(strength - mean_strength, F.lit(_MAX_STRENGTH)), F.lit(-_MAX_STRENGTH)
    )
    return features.select("doc_id", clipped.alias("strength"))


def compute_quantile_thresholds(strengths: DataFrame) -> list[QuantileThreshold]:
    """Return all candidate strength thresholds, from rejecting no documents to rejecting all."""
    midpoints, counts = _compute_histogram(strengths)
    if not len(midpoints):
        return [QuantileThreshold(0.0, 0.0)]
    thresholds = np.concatenate(
        [midpoints[:1] - 1, (midpoints[:-1] + midpoints[1:]) / 2, midpoints[-1:] + 1]
    )
    quantiles = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    return list(map(QuantileThreshold, thresholds.tolist(), quantiles.tolist()))


def select_best_quantile(
    thresholds: list[QuantileThreshold], strengths: DataFrame, labels: DataFrame
) -> float:
    """Return the quantile that minimizes log loss on ``labels``, or 0 if either class is missing."""
    labelled = settle(strengths.join(labels, "doc_id"), "labelled")
    pos_strengths, pos_counts = _compute_histogram(labelled.filter("good"))
    neg_strengths, neg_counts = _compute_histogram(labelled.filter("NOT good"))

    def log_loss(threshold: QuantileThreshold) -> float:
        pos_loss = pos_counts @ np.logaddexp(0, threshold.strength - pos_strengths)
        return pos_loss + neg_counts @ np.logaddexp(
            0, neg_strengths - threshold.strength
        )

    return (
        min(thresholds, key=log_loss).quantile
        if len(pos_strengths) and len(neg_strengths)
        else 0.0
    )


def score_against_quantile(
    strengths: DataFrame, thresholds: list[QuantileThreshold], quantile: float
) -> DataFrame:
    """Add ``score``, the win probability against a document at ``quantile``, and 0/1 ``predicted``.

    Documents in the same histogram bin get the same prediction, so the rejected fraction is at
    most ``quantile``.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {quantile}")
    threshold = max(
        candidate for candidate in thresholds if candidate.quantile <= quantile
    )
    scored = strengths.withColumn(
        "score", 1 / (1 + F.exp(threshold.strength - F.col("strength")))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on 0/1 ``quality`` and return each document's ``strength``, ``score`` and ``predicted``.

    ``quantile`` is the fraction to reject; it defaults to the value that best fits the labels.
    Scores depend only on the text, so identical texts tie, and empty text is scored normally.
    Labels that are null, conflicting or match no document are ignored; if only one class remains,
    nothing is rejected. Duplicate rows are preserved, and empty input yields empty output.
    """
    features = settle(extract_text_features(docs), "features")
    valid_labels = (
        labels.join(features.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .filter("least = most")
    )
    valid_labels = settle(
        valid_labels.selectExpr("doc_id", "most = 1 AS good"), "labels"
    )
    strengths = fit_strengths(features, build_preference_pairs(valid_labels), max_pairs)
    strengths = settle(strengths, "strengths")
    thresholds = compute_quantile_thresholds(strengths)
    if quantile is None:
        quantile = select_best_quantile(thresholds, strengths, valid_labels)
    return score_against_quantile(strengths, thresholds, quantile)


def _compute_histogram(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted midpoints of the non-empty bins and their document counts."""
    histogram = strengths.groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT)).count()
    bins, counts = np.reshape(sorted(map(tuple, histogram.collect())), (-1, 2)).T
    return (bins + 0.5) / _BINS_PER_UNIT, counts
