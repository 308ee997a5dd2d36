"""Anomaly detection with spectral residual saliency maps and a neural network trained on them (Ren et al., 2019)."""

import zlib
from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchloom.functions.numbers import COMPARISON_DECIMALS
from watchloom.models.grids import per_series

MIN_BUCKETS = 24
MIN_RANGE = 1e-6

# The network's input window includes this many buckets on each side of the bucket being scored.
CONTEXT_BUCKETS = 6
HIDDEN_UNITS = 8
SYNTHETIC_ANOMALY_FRACTION = 0.02


def forward_fill_grid(
    slots: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Forward-fill the series onto a contiguous grid. Return None if it is too short or too flat to score."""
    grid = np.arange(slots[0], slots[-1] + 1)
    if len(grid) < MIN_BUCKETS or np.ptp(values) < MIN_RANGE:
        return None
    return grid, np.repeat(values, np.diff(slots, append=slots[-1] + 1))


def compute_saliency_map(values: np.ndarray) -> np.ndarray:
    """Compute spectral residual saliency by dividing the spectrum by its smoothed amplitude and inverting the FFT."""
    spectrum = np.fft.fft(values)
    log_amplitude = np.log(np.abs(spectrum) + 1e-8)
    smoothed_amplitude = np.exp(
        (np.roll(log_amplitude, 1) + log_amplitude + np.roll(log_amplitude, -1)) / 3
    )
    return np.abs(np.fft.ifft(spectrum / smoothed_amplitude))


def flag_salient_buckets(
    buckets: DataFrame, step: timedelta, factor: float = 4.0
) -> DataFrame:
    """Compute the saliency of each grid bucket and flag those above ``factor`` times the series' mean saliency."""

    def score_series(
        slots: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray] | None:
        if (grid := forward_fill_grid(slots, values)) is None:
            return None
        saliency = compute_saliency_map(grid[1])
        return dict(
            slot=grid[0],
            value=grid[1],
            saliency=saliency,
            flagged=saliency > factor * saliency.mean(),
        )

    return per_series(
        buckets, step, score_series, "value DOUBLE, saliency DOUBLE, flagged BOOLEAN"
    )


def build_saliency_windows(values: np.ndarray) -> np.ndarray:
    """Return the saliency window around each bucket, normalized to be comparable across series."""
    # The FFT treats the series as periodic, so detrend it first to remove the jump between its end and its start.
    start = np.median(values[:3])
    end = np.median(values[-3:])
    saliency = compute_saliency_map(values - np.linspace(start, end, len(values)))
    normalized = np.log1p(saliency / (saliency.mean() or 1.0)) - np.log(2)
    return sliding_window_view(
        np.pad(normalized, CONTEXT_BUCKETS, "reflect"), 2 * CONTEXT_BUCKETS + 1
    )


def train_network(
    buckets: DataFrame, step: timedelta, negatives_per_positive: int | None = None
) -> MultilayerPerceptronClassificationModel | None:
    """Train a network to detect synthetic spikes and dips injected into real series, so no labels are needed.

    A single multilayer perceptron slides over each saliency map, which makes it a 1D convolutional network. Returns
    None if no series is long enough to train on. Every bucket is a training example, unless ``negatives_per_positive``
    limits the number of unmodified buckets sampled per synthetic anomaly.
    """

    def generate_examples(
        slots: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray] | None:
        if (grid := forward_fill_grid(slots, values)) is None:
            return None
        rng = np.random.default_rng(
            zlib.crc32(slots.tobytes() + values.astype(np.float32).tobytes())
        )
        noise = np.abs(np.diff(values)).mean()
        slots, values = grid
        num_anomalies = max(1, round(SYNTHETIC_ANOMALY_FRACTION * len(slots)))
        indices = rng.permutation(len(slots))[
            : (
                num_anomalies * (1 + negatives_per_positive)
                if negatives_per_positive
                else None
            )
        ]
        values[indices[:num_anomalies]] += (
            rng.choice([-1, 1], num_anomalies)
            * rng.uniform(5, 15, num_anomalies)
            * noise
        )
        return dict(
            slot=slots[indices],
            window=build_saliency_windows(values)[indices],
            label=np.arange(len(indices)) < num_anomalies,
        )

    def get_first_bucket(
        slots: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray] | None:
        return forward_fill_grid(slots, values) and dict(
            slot=slots[:1], value=values[:1]
        )

    if not per_series(buckets, step, get_first_bucket, "value DOUBLE").count():
        return None
    examples = per_series(
        buckets, step, generate_examples, "window ARRAY<DOUBLE>, label BOOLEAN"
    )
    # No need to materialize the examples: MLlib reads them once and caches them in its own blocks.
    training = examples.select(
        array_to_vector("window").alias("features"), F.col("label").cast("int")
    )
    network = MultilayerPerceptronClassifier(
        layers=[2 * CONTEXT_BUCKETS + 1, HIDDEN_UNITS, 2], maxIter=25, seed=0
    )
    return network.fit(training)


def _predict_probabilities(
    windows: np.ndarray, layer_sizes: Sequence[int], weights: np.ndarray
) -> np.ndarray:
    """Return the MLP's probability of class 1 for each window. ``weights`` holds each layer's matrix, then its bias."""
    activations = np.nan_to_num(windows)
    for layer, (in_dim, out_dim) in enumerate(pairwise(layer_sizes)):
        matrix, bias, weights = np.split(
            weights, [in_dim * out_dim, (in_dim + 1) * out_dim]
        )
        with np.errstate(over="ignore"):
            activations = (
                1 / (1 + np.exp(-activations)) if layer else activations
            ) @ matrix.reshape(in_dim, out_dim) + bias
    return np.exp(activations[:, 1] - np.logaddexp(*activations.T))


def score_with_network(
    buckets: DataFrame,
    step: timedelta,
    network: MultilayerPerceptronClassificationModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each grid bucket with the network's anomaly probability and flag those above ``threshold``."""
    model_params = (
        None if network is None else (network.getLayers(), network.weights.toArray())
    )

    def score_series(
        slots: np.ndarray, values: np.ndarray
    ) -> dict[str, np.ndarray] | None:
        if (grid := forward_fill_grid(slots, values)) is None:
            return None
        score = (
            _predict_probabilities(build_saliency_windows(grid[1]), *model_params)
            if model_params
            else np.full(len(grid[0]), np.nan)
        )
        return dict(slot=grid[0], value=grid[1], score=score.round(COMPARISON_DECIMALS))

    return per_series(
        buckets, step, score_series, "value DOUBLE, score DOUBLE"
    ).withColumn("flagged", F.col("score") > threshold)
