"""Executor-side loss, gradient and Hessian computation for the wide logistic regression.

A block is ``(labels, weights, numeric, indices, slots, sizes)``. ``numeric`` has shape (features, rows), starts with
an all-ones intercept feature and is multiplied by the leading shared coefficients. ``indices`` has shape (categorical
columns, rows) and indexes the remaining ones. Rows form contiguous groups of the given ``sizes``, one for each of the
``slots`` whose coefficient is local to this block. Local coefficients are solved here, so all results are evaluated
at their optimum. A block may have no local slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast

OWN_TOLERANCE = 1e-8
# Probabilities saturate at 0 or 1 well before this limit, and the product of two such odds is still a finite double.
MAX_LOG_ODDS = 300


def solve_local_coefficients(
    block: tuple, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's optimal local coefficients and the resulting log-odds of each row."""
    labels, weights, numeric, indices, slots, sizes = block
    offsets = np.einsum("i,ij->j", shared[: len(numeric)], numeric) + shared[
        indices
    ].sum(axis=0)
    local_coefs = np.zeros(len(slots))
    starts = sizes.cumsum() - sizes
    if not len(slots):
        return local_coefs, offsets
    # A step scales all odds in a group by the same factor, so it needs one exponential per slot rather than per row.
    inverse_odds = _odds_against(offsets)
    weights = weights.astype(float)
    while True:
        probs = np.reciprocal(
            np.repeat(_odds_against(local_coefs), sizes) * inverse_odds + 1
        )
        gradient = local_coefs + np.add.reduceat(weights * (probs - labels), starts)
        step = gradient / (1 + np.add.reduceat(weights * probs * (1 - probs), starts))
        if not np.abs(step).max() > OWN_TOLERANCE:
            return local_coefs, offsets + np.repeat(local_coefs, sizes)
        # With logarithmic damping, a Newton step on log loss never overshoots.
        local_coefs -= np.sign(step) * np.log1p(np.abs(step))


def loss_totals(
    blocks: Iterable[tuple], shared: Broadcast, with_curvature: bool
) -> Iterator[list]:
    """Yield the loss and gradient, and optionally the numeric Hessian and the categorical Hessian diagonal."""
    num_coefs = len(shared.value)
    loss = 0.0
    gradient = np.zeros(num_coefs)
    hessian = 0.0
    diagonal = np.zeros(num_coefs)
    for block in blocks:
        labels, weights, numeric, indices, _, sizes = block
        local_coefs, log_odds = solve_local_coefficients(block, shared.value)
        probs = _sigmoid(log_odds)
        errors = weights * (probs - labels)
        losses = ((log_odds > 0) - labels) * log_odds - np.log(
            np.maximum(probs, 1 - probs)
        )
        loss += (weights * losses).sum() + np.square(local_coefs).sum() / 2
        gradient[: len(numeric)] += np.einsum("ij,j->i", numeric, errors)
        for column in indices:
            gradient += np.bincount(column, errors, num_coefs)
        if with_curvature:
            curvature = weights * probs * (1 - probs)
            hessian, diagonal = add_totals(
                [hessian, diagonal],
                _reduced_hessian(numeric, indices, sizes, curvature, num_coefs),
            )
    yield [
        loss,
        gradient.astype(np.float32),
        *([hessian, diagonal.astype(np.float32)] if with_curvature else []),
    ]


def add_totals(left: list, right: list) -> list:
    """Merge two partial results of :func:`loss_totals`."""
    return [a + b for a, b in zip(left, right, strict=True)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + _odds_against(log_odds))


def _odds_against(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))


def _reduced_hessian(
    numeric: np.ndarray,
    indices: np.ndarray,
    sizes: np.ndarray,
    curvature: np.ndarray,
    num_coefs: int,
) -> list:
    """Return the numeric Hessian and categorical diagonal with local coefficients eliminated (Schur complement)."""
    weighted = numeric * curvature
    hessian = np.einsum("ik,jk->ij", weighted, numeric)
    diagonal = sum(np.bincount(column, curvature, num_coefs) for column in indices)
    if len(sizes):
        starts = sizes.cumsum() - sizes
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        local_hessian = 1 + np.add.reduceat(curvature, starts)
        cross_terms = np.add.reduceat(weighted, starts, axis=1)
        hessian -= np.einsum("ik,jk->ij", cross_terms / local_hessian, cross_terms)
        for column in indices:
            pairs, pair_indices = np.unique(
                group_ids * num_coefs + column, return_inverse=True
            )
            correction = (
                np.bincount(pair_indices, curvature) ** 2
                / local_hessian[pairs // num_coefs]
            )
            diagonal -= np.bincount(pairs % num_coefs, correction, num_coefs)
    return [hessian, diagonal]
