"""Estimation of the risk score's flag weights from moderator verdicts."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch import rules
from stallwatch.functions.scoring import flag_bitmask
from stallwatch.operators.frames import create_local_df

BASE_CAUSE = "base"

_MAX_ITERATIONS = 20_000
_TOLERANCE = 1e-9


def fit_flag_weights(risk_events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Fit maximum-likelihood flag weights to the decided verdicts and return them with their example counts.

    The model is the noisy-OR risk score plus a `BASE_CAUSE` present in every event. The likelihood depends only on
    the counts per flag combination, so Spark aggregates any number of examples to at most 128 rows.
    """
    examples = risk_events.select(
        "risk_event_id", flag_bitmask(F.col("flags")).alias("pattern")
    ).join(verdicts.filter("upheld IS NOT NULL"), "risk_event_id")
    counts = sorted(
        examples.groupBy("pattern").agg(F.count("*"), F.count_if("upheld")).collect()
    )
    patterns, example_counts, upheld_counts = (
        np.array(counts, np.int64).reshape(-1, 3).T
    )
    causes = (BASE_CAUSE, *rules.FLAGS)
    indicators = (patterns[:, None] * 2 + 1) >> np.arange(len(causes)) & 1
    weights = _fit_weights_em(indicators, example_counts, upheld_counts)
    rows = zip(
        causes,
        (example_counts @ indicators).tolist(),
        (upheld_counts @ indicators).tolist(),
        weights.tolist(),
    )
    schema = "flag string, examples bigint, upheld_examples bigint, weight double"
    return create_local_df(risk_events.sparkSession, list(rows), schema)


def _fit_weights_em(
    indicators: np.ndarray, example_counts: np.ndarray, upheld_counts: np.ndarray
) -> np.ndarray:
    """Fit weights by expectation-maximization, updating each to its cause's expected activation rate when present.

    The log-likelihood is concave in -log(1 - weight), so the iterations converge to the global maximum.
    """
    cause_counts = example_counts @ indicators
    weights = np.where(cause_counts > 0, 0.5, 0.0)
    for _ in range(_MAX_ITERATIONS):
        probs = 1 - np.prod(1 - indicators * weights, axis=1)
        activations = weights * (
            np.divide(
                upheld_counts,
                probs,
                out=np.zeros(len(example_counts)),
                where=upheld_counts > 0,
            )
            @ indicators
        )
        weights, previous_weights = (
            np.minimum(activations / np.maximum(cause_counts, 1), 1),
            weights,
        )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
