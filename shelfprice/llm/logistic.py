"""Logistic regression on a bounded sample of sparse examples, fitted by coordinate descent."""

from collections.abc import Sequence

import numpy as np

from shelfprice.llm.batches import runs

_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_STEP_SIZE = 1.0
_EMPTY_INDICES = np.zeros(0, np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    examples: Sequence[Sequence[int]],
    targets: np.ndarray,
    num_features: int,
    l1: float,
    l2: float,
    perturbations: Sequence[tuple[Sequence[int], Sequence[int]]] = (),
    invariance_penalty: float = 0.0,
    fit_bias: bool = True,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its weights and bias. Examples list distinct feature indices, and targets are in [0, 1].

    Each of the `perturbations` holds the (added, removed) features of an edit. The squared shift it causes
    in the log-odds is penalized with weight `invariance_penalty`. A pseudocount of 0.5 per class keeps the
    bias finite, so every probability is 0.5 when there are no examples.
    """
    feature_rows = _rows_by_feature(examples)
    added_rows, removed_rows = (
        _rows_by_feature([perturbation[side] for perturbation in perturbations])
        for side in (0, 1)
    )
    weights = np.zeros(num_features)
    bias = fit_bias * np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))
    logits = np.full(len(targets), bias)
    logit_shifts = np.zeros(len(perturbations))
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights.copy()
        for feature, rows in feature_rows.items():
            added = added_rows.get(feature, _EMPTY_INDICES)
            removed = removed_rows.get(feature, _EMPTY_INDICES)
            probs = sigmoid(logits[rows])
            weight = weights[feature]
            gradient = (probs - targets[rows]).sum() + l2 * weight
            hessian = probs @ (1 - probs) + l2
            if len(added) or len(removed):
                gradient += (
                    2
                    * invariance_penalty
                    * (logit_shifts[added].sum() - logit_shifts[removed].sum())
                )
                hessian += 2 * invariance_penalty * (len(added) + len(removed))
            newton_weight = weight - gradient / hessian
            step = (
                np.sign(newton_weight) * max(abs(newton_weight) - l1 / hessian, 0)
                - weight
            )
            if step := min(max(step, -_MAX_STEP_SIZE), _MAX_STEP_SIZE):
                weights[feature] += step
                logits[rows] += step
                logit_shifts[added] += step
                logit_shifts[removed] -= step
        probs = sigmoid(np.append(logits, bias))
        step = (targets.sum() + 0.5 - probs.sum()) / (probs @ (1 - probs))
        step = fit_bias * np.clip(step, -_MAX_STEP_SIZE, _MAX_STEP_SIZE)
        bias += step
        logits += step
        if (
            np.abs(weights - prev_weights).max(initial=abs(step))
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return weights, float(bias)


def _rows_by_feature(examples: Sequence[Sequence[int]]) -> dict[int, np.ndarray]:
    features = np.concatenate([_EMPTY_INDICES, *examples]).astype(np.int32)
    rows = np.repeat(
        np.arange(len(examples), dtype=np.int32), [len(example) for example in examples]
    )
    order = np.argsort(features, kind="stable")
    features, rows = features[order], rows[order]
    return {int(features[start]): rows[start:stop] for start, stop in runs(features)}
