"""Train a text quality classifier with positive-unlabelled (PU) learning.

No negative labels are needed. The corpus is a mixture of positives and negatives with an estimated
class prior, so the negative risk is the risk on the whole corpus minus that on its positives, as
estimated from trusted texts. The difference is clamped at zero to prevent overfitting (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", NIPS 2017).
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit

from parcelweave.functions import arrays
from parcelweave.llm.columns import logistic, valid_text
from parcelweave.llm.logistic import fit_logistic, sigmoid, with_intercept
from parcelweave.llm.words import map_texts, split_words, window_hashes

# The first signals measure the fraction of a text's words that match each of these patterns.
WORD_PATTERNS = {
    "with_symbols": r"[^\pL\pN\pM.,;:!?'’\"()-]|[^\pL\pN\pM]{3}|[!?]{2}",
    "without_letters": r"^\PL+$",
    "in_capitals": r"\p{Lu}{2}",
    "ending_a_clause": r"\pL[.,;:!?]$",
    "short": r"^\pL{1,3}$",
}
SIGNALS = (*WORD_PATTERNS, "repeated_words", "repeated_phrases", "brevity")
# Histogram bins per signal, giving at most 4 ** 8 grid cells.
_LEVELS = 4
_PRECISION = 2**20
_PENALTY, _STEPS, _STEP_SIZE = 1e-4, 3000, 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with an intercept, a weight per signal, and the positive class ``prior``."""

    weights: Sequence[float]
    prior: float

    def score(self, signals_df: DataFrame) -> DataFrame:
        """Add ``quality``, the positive class probability, to the output of ``measure_signals``."""
        return signals_df.withColumn("quality", logistic(self.weights, col("signals")))


class SignalHistogram(NamedTuple):
    """Non-empty grid cells: their coordinates (``places``), mean ``signals`` and row ``counts``."""

    places: np.ndarray
    signals: np.ndarray
    counts: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return self.counts / self.counts.sum()


def measure_signals(documents: DataFrame) -> DataFrame:
    """Add a ``signals`` column with the ``SIGNALS`` of each full text, each in [0, 1].

    Signals measure form rather than vocabulary to avoid topic bias. Null or empty texts score 1 for
    brevity and 0 otherwise. Rows are processed independently, so ids and duplicates have no effect.
    """
    return documents.withColumn(
        "signals", map_texts(_compute_signals, valid_text(), "array<double>")
    )


def fit_quality_model(trusted: DataFrame, corpus: DataFrame) -> QualityModel:
    """Fit a model on the ``signals`` of trusted (positive) texts and the unlabelled corpus.

    All rows, including duplicates, are aggregated into histograms of bounded size. If either input
    is empty, the returned model scores every text as 0.5.
    """
    positives = _build_signal_histogram(trusted)
    unlabelled = _build_signal_histogram(corpus)
    if not len(positives.counts) or not len(unlabelled.counts):
        log.warning(
            "no quality model can be learned without trusted texts and a corpus"
        )
        return QualityModel([0.0] * (1 + len(SIGNALS)), 0.5)
    prior = estimate_prior(positives, unlabelled)
    return QualityModel(minimize_risk(positives, unlabelled, prior).tolist(), prior)


def estimate_prior(positives: SignalHistogram, unlabelled: SignalHistogram) -> float:
    """Estimate the positive class prior by best bin estimation (Garg et al., NeurIPS 2021).

    In a purely positive region, the ratio of unlabelled to positive mass equals the prior. A
    positive-vs-unlabelled classifier locates the region, and a sampling error bound sets its size.
    """
    signals = np.concatenate([positives.signals, unlabelled.signals])
    weights = np.concatenate([positives.shares, unlabelled.shares])
    is_trusted = np.arange(len(weights)) < len(positives.counts)
    scores = with_intercept(signals) @ fit_logistic(
        signals, is_trusted, weights, _PENALTY
    )
    coords = np.concatenate([positives.places, unlabelled.places])
    cell_ids = np.unique(coords, axis=0, return_inverse=True)[1]
    # Score per cell so its positive and unlabelled rows fall on the same side of the threshold.
    scores = np.bincount(cell_ids, scores * weights) / np.bincount(cell_ids, weights)
    ranks = np.argsort(np.argsort(-scores))[cell_ids]
    positive_mass = np.bincount(ranks, weights * is_trusted).cumsum()
    unlabelled_mass = np.bincount(ranks, weights * ~is_trusted).cumsum()
    error = sum(
        np.sqrt(np.log(40) / (2 * hist.counts.sum()))
        for hist in (positives, unlabelled)
    )
    best_bin = np.argmax(positive_mass / (unlabelled_mass + error))
    return float(min(unlabelled_mass[best_bin] / positive_mass[best_bin], 1.0))


def minimize_risk(
    positives: SignalHistogram, unlabelled: SignalHistogram, prior: float
) -> np.ndarray:
    """Fit the intercept and weights by minimizing the non-negative PU risk with logistic loss."""
    x_pos = with_intercept(positives.signals)
    x_unl = with_intercept(unlabelled.signals)
    pos_mass = prior * positives.shares
    unl_mass = unlabelled.shares
    weights, momentum, sq_avg = np.zeros((3, x_pos.shape[1]))
    best = np.inf, weights
    for step in range(_STEPS):
        pos_logits = x_pos @ weights
        unl_logits = x_unl @ weights
        risk = (
            pos_mass @ np.logaddexp(0, -pos_logits) + _PENALTY / 2 * weights @ weights
        )
        gradient = _PENALTY * weights - pos_mass * sigmoid(-pos_logits) @ x_pos
        neg_risk = unl_mass @ np.logaddexp(0, unl_logits) - pos_mass @ np.logaddexp(
            0, pos_logits
        )
        if neg_risk > 0:
            risk += neg_risk
            gradient += unl_mass * sigmoid(unl_logits) @ x_unl
            gradient -= pos_mass * sigmoid(pos_logits) @ x_pos
        if risk < best[0]:
            best = risk, weights
        momentum = 0.9 * momentum + 0.1 * gradient
        sq_avg = 0.99 * sq_avg + 0.01 * gradient**2
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * momentum / (
            np.sqrt(sq_avg) + 1e-9
        )
    return best[1]


def _build_signal_histogram(signals_df: DataFrame) -> SignalHistogram:
    """Aggregate signals by grid cell. Integer sums keep the model independent of partitioning."""
    signals = [col("signals")[i] for i in range(len(SIGNALS))]
    bins = (least(floor(signal * _LEVELS), lit(_LEVELS - 1)) for signal in signals)
    sums = (F.sum(floor(signal * _PRECISION)) for signal in signals)
    cells = sorted(signals_df.groupBy(*bins).agg(*sums, count("*")).collect())
    table = np.array(cells, float).reshape(-1, 2 * len(SIGNALS) + 1)
    coords, totals, counts = np.split(table, [len(SIGNALS), -1], axis=1)
    return SignalHistogram(coords, totals / counts / _PRECISION, counts.ravel())


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    encoded = words.array().dictionary_encode()
    counts = words.counts
    codes = encoded.indices.to_numpy()
    text_indices = arrays.parent_indices(counts)
    vocabulary = encoded.dictionary.cast(pa.string())
    matches = [
        text_indices[
            pc.match_substring_regex(vocabulary, pattern).to_numpy(False)[codes]
        ]
        for pattern in WORD_PATTERNS.values()
    ]
    matches.append(text_indices[~arrays.run_start_mask(codes, text_indices)])
    trigram_counts = np.maximum(counts - 2, 0)
    trigrams = (
        window_hashes(codes.astype(np.uint64) + 1, counts, trigram_counts, 3) >> 24
    )
    trigrams = np.sort(
        arrays.parent_indices(trigram_counts) << 40 | trigrams.view(np.int64)
    )
    matches.append(trigrams[~arrays.run_start_mask(trigrams)] >> 40)
    ratios = [
        np.bincount(hits, minlength=len(texts)) / np.maximum(counts, 1)
        for hits in matches
    ]
    # The square root spreads out small ratios, where high- and low-quality texts already differ.
    signals = np.sqrt(np.column_stack([*ratios, 1 / (1 + counts)]))
    return arrays.to_lists(signals.ravel(), len(SIGNALS) * np.arange(len(texts) + 1))
